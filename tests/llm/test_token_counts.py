from hypothesis import given, settings
from hypothesis import strategies as st

from benefold.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from benefold.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_rows


def greedy_token_count(word, vocab, max_token_bytes=130):
    data, start, count = b" " + word, 0, 0
    while start < len(data):
        ends = range(min(len(data), start + max_token_bytes), start, -1)
        start, count = (
            next((end for end in ends if data[start:end] in vocab), None),
            count + 1,
        )
        if start is None:
            return 0
    return count


PIECES = st.builds(
    lambda *parts: "".join(parts).encode(),
    st.sampled_from(["", " "]),
    st.text("ab", max_size=4),
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.sets(PIECES, min_size=4, max_size=20), st.text("ab", min_size=1, max_size=14))
def test_automaton_matches_greedy_search(pieces, word):
    assert LongestMatchAutomaton(pieces).count(word.encode()) == greedy_token_count(
        word.encode(), pieces
    )


def test_wordpiece_vocabulary_with_unknown_words(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    df = documents(spark, [(1, "abcdz abcdx"), (2, "abcd b a")])
    counts_df = count_tokens(df, read_word_pieces(tmp_path / "vocab.txt"))
    assert_rows(
        counts_df.select("n_words", "n_tokens", "n_unknown"), [(2, 5, 0), (3, 3, 2)]
    )


def test_edge_cases_with_public_vocabulary(spark):
    vocab = set(read_word_pieces(vocabulary_path("byte_bpe_50k.tiktoken")))
    expected = []
    for doc_id, text, _, _ in edge_case_rows():
        counts = [
            greedy_token_count(word.encode(), vocab) for word in split_words(text)
        ]
        expected.append((doc_id, len(counts), sum(counts), 0, "extra"))
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, edge_case_rows())), vocab
    )
    assert_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown", "size"), expected
    )


def test_empty_table_and_all_null_texts(spark):
    assert count_tokens(documents(spark, []), [b" a"]).collect() == []
    assert count_tokens(documents(spark, [(1, None)]), [b" a"]).first().n_tokens == 0
