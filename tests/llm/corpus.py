"""Small test corpora. All text is synthetic, including the low-quality samples."""

import random
import re

from benefold.sources.parquet_files import literal_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for their own intermediate and output columns.
CLASHING_NAMES = (
    "row key size count copy copies draw lane shard slot lines line number kept score piece length "
    "digest fingerprint n_words n_tokens class_id target weight _key _lane _copies"
).split()
_SYLLABLES = "ba ke mi lo tu ra sen dor fi wan el ost ü né".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.1
        words.append(word + "." * starts_sentence)
    return " ".join(words)


def replace_words(text, n_changes, seed):
    """Replace `n_changes` random words in `text` with unique placeholders."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_changes):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


def generate_low_quality_text(seed):
    """Generate prose degraded by symbol noise, all-caps exclamations or repeated words."""
    words = generate_prose(seed, 40).split()
    repetitive_text = " ".join(f"{word} " * 15 for word in words[:4])
    return ["### ".join(words), "!! ".join(words).upper(), repetitive_text][seed % 3]


def edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, duplicate ids and rows."""
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\n\r\n", "en", None),
        (None, generate_prose("no id", 30), None, "web"),
        (None, None, "en", "web"),
        (9004, generate_prose("one id", 30), "en", "web"),
        (9004, generate_prose("same id", 30), "en", "web"),
        (9005, generate_prose("twice", 30), "en", "web"),
        (9005, generate_prose("twice", 30), "en", "web"),
        (9006, generate_prose("long", 40_000), "en", "books"),
        (9007, "x" * 100_000, "en", "books"),
        (-(2**63), "😀 naïve café\x0b日本語\x0c İ ΟΔΟΣ\x00", "ja", "😀"),
        (2**63 - 1, "word", "en", "￿"),
    ]


def documents(spark, rows):
    """Build a DataFrame of (doc_id, text[, lang[, source]]) rows in up to three partitions."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return literal_table(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)


def write_folder(data_dir, **tables):
    """Write each DataFrame to `<data_dir>/<name>.parquet` and return the directory."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def with_clashing_columns(df):
    """Add columns that could break an operator through name collisions or unusual types."""
    extra_cols = [f"'extra' AS {name}" for name in CLASHING_NAMES]
    return df.selectExpr("*", *extra_cols, "map(1, 2) AS `odd.name`")
