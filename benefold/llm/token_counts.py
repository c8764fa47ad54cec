"""Count greedy WordPiece tokens in a single pass over each word, without materializing them.

See Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece tokenization" (EMNLP 2021). Their
automaton stores a list of failure pops per node; this one stores only the length of that list.
"""

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from benefold.llm.batches import WordCache, DictionaryEncodedWords, map_texts
from benefold.llm.columns import text_or_empty

WORD_START = b" "
_ROOT, _NOWHERE = 0, -1
_COUNTS = ("n_words", "n_tokens", "n_unknown")


def read_word_pieces(path: Path | str) -> list[bytes]:
    """Read the pieces in a vocabulary file, with word-initial pieces prefixed by `WORD_START`.

    A `.tiktoken` rank file already uses that format. Any other file is parsed as a WordPiece
    vocabulary: one piece per line, with a `##` prefix on continuation pieces.
    """
    lines = list(filter(None, Path(path).read_bytes().splitlines()))
    if Path(path).suffix == ".tiktoken":
        return [base64.b64decode(line.split()[0]) for line in lines]
    return [line[2:] if line.startswith(b"##") else WORD_START + line for line in lines]


class LongestMatchAutomaton:
    """A trie of word pieces with failure links for greedy longest-match tokenization.

    When the next byte has no edge, greedy matching pops pieces off the front of the node's string
    until the remaining suffix is in the trie. `_popped` stores the number of pieces popped, and
    `_failure` the node for that suffix.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children, terminal_nodes = [{}], set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        failure = [_NOWHERE] * len(children)
        popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            queue.extend(children[parent].values())
            for byte, node in children[parent].items():
                if node in terminal_nodes:
                    failure[node], popped[node] = _ROOT, 1
                    continue
                suffix_node = failure[parent]
                count = popped[parent]
                while suffix_node != _NOWHERE and byte not in children[suffix_node]:
                    suffix_node, count = (
                        failure[suffix_node],
                        count + popped[suffix_node],
                    )
                if suffix_node != _NOWHERE:
                    failure[node], popped[node] = children[suffix_node][byte], count
        self._children = children
        self._failure = failure
        self._popped = popped

    def count(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or 0 if greedy matching fails."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, count = _ROOT, 0
        for byte in WORD_START + word:
            while byte not in children[node]:
                node, count = failure[node], count + popped[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][byte]
        while node > _ROOT:
            node, count = failure[node], count + popped[node]
        return count if node == _ROOT else 0


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add or replace `n_words`, `n_tokens` and `n_unknown`, computed over each row's full `text`.

    Words are split on ASCII whitespace. A word that cannot be tokenized counts as one unknown
    token. All three counts are zero for null or empty text. Rows are processed independently, so
    IDs, duplicates and other columns pass through, and empty input produces empty output.
    """
    automaton = LongestMatchAutomaton(pieces)
    count_cache = WordCache(lambda words: map(automaton.count, words))

    def count_batch(texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords(texts)
        n_pieces = np.array(count_cache(words.spellings()), np.int64)
        counts = (
            words.counts,
            words.totals(np.maximum(n_pieces, 1)),
            words.totals(n_pieces == 0),
        )
        return pa.StructArray.from_arrays(counts, _COUNTS)

    stats = map_texts(
        text_or_empty(), count_batch, ", ".join(f"{name} bigint" for name in _COUNTS)
    )
    return docs.withColumns({name: stats[name] for name in _COUNTS})
