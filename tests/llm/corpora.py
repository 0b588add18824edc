"""Small test corpora. All texts, including the personal data in them, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row node root bucket size score kept copies unit label start end spans words lines line shard slot first "
    "text_hash n_words n_shingles component_id failures chosen fresh target weight count place item_id coverage"
).split()


def generate_text(seed: int, num_words: int, per_line: int = 20) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuvwéñ", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly selected words in the text with newly generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus from (ID, text[, source]) rows, adding columns that clash with the operators' internal names."""
    records = [
        (
            doc_id,
            text,
            text and "en",
            source[0] if source else None,
            len(text) if text else None,
        )
        for doc_id, text, *source in rows
    ]
    return (
        create_df(spark, DOCUMENTS_SCHEMA, records)
        .coalesce(3)
        .withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})
    )


EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "web"),
    (9004, "one", "books"),
    (9005, "ONE", None),
    (9006, "😀 naïve\xa0text\u2003with wide\x85spaces \x00 and 漢字 " * 8, "Web"),
    (9007, generate_text(9007, 60), "web"),
    (9007, generate_text(9007, 60), "web"),
    (9008, generate_text(9008, 60), "books"),
    (9008, generate_text(9009, 60), "books"),
    (None, generate_text(9010, 60), "web"),
    (None, None, None),
    (-5, generate_text(9011, 30_000), "books"),
    (2**40, "a" * 3000, "é"),
]
