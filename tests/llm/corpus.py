"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th he in er an re on st ing ly wh sh".split(),
    "de": "ei ch un ge sch keit ü ä ß pf ver zu".split(),
    "fr": "eau ou é è ç ai oi que ment elle ier eux".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row row_key chunk range place content position run kept keep_id group_size size source_size target
    copies rate weight source_key signature band pivot shingles set n_shingles component_id start end length offset ids
    gram perplexity threshold keep predicted score lang_pred edits found entity rewritten owner repository findings
    cells cell rank query_id count col repeat _salt""".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, optionally followed by ``lang`` and ``source``."""
    return spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (901, None, "en", "web"),
        (902, "", None, None),
        (903, " \t\r\n\x0b\x0c", "de", "news"),
        (904, generate_text(904, 60_000), "en", "web"),
        (905, "x" * 100_000, "en", None),
        (906, generate_text(906, 40), "en", "news"),
        (906, generate_text(906, 40), "en", "news"),
        (907, generate_text(907, 30, "fr"), "fr", "web"),
        (907, generate_text(908, 30, "de"), "de", "web"),
        (None, generate_text(909, 25), "en", "web"),
        (None, None, None, None),
        (-3, "naïve 😀 é no break   \x00 İSTANBUL 12345", None, ""),
        (2**63 - 1, "... 42 !!!", "en", "web"),
    ]
