"""Small corpora for tests. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "node content digest copies count place score predicted verdict shard slot target rate group "
    "posterior n_tokens domain toxic quality size turn paragraph family length piece ids offset "
    "sequence_id component_id n_links kept fingerprint word bucket tree salt"
).split()

# Edge cases: null and empty text, assorted whitespace, combining marks and special case mappings.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "a",
    "\x00",
    "12 34.5, !?",
    "It's DON'T x'S 'll a.b,c... end.",
    "İstanbul ΣΟΦΟΣ J̌ é ́x ǅ ß",
    "no\xa0break wide\x1cfile\x85next\x0bline\x0cfeed",
    "日本語のテキスト 🌿🌿 a<|endoftext|>b <|ENDOFTEXT|>.",
    "z" * 5000,
)


def words(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> list[str]:
    """Generate random words of three to eight letters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    return " ".join(words(count, seed, alphabet))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition `df` and add extra columns to expose column name collisions in operators."""
    return df.repartition(3).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("extra"))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and optional language and source."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
