"""Small test corpora and shared helpers. All texts are synthetic."""

import re
from collections.abc import Iterable
from functools import cache
from os import environ
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickweir.llm.tokenizer import DEFAULT_TOKENIZER
from clickweir.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.support import make_df

NO_BROADCAST = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "key row count _maybe digest label first size start pos words lines runs rest spans node ids "
    "shared answer n_words n_hit n_tokens Score predicted kept one_stays _salt _slot odd.name"
).split()


def random_text(seed: object, num_words: int) -> str:
    """Generate random words that are unlikely to repeat across seeds."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
    )


LONG_TEXT = "\n".join(random_text(("long", line_no), 40) for line_no in range(3_000))

# Null IDs and texts, empty and blank texts, duplicate rows and IDs, special characters, ~1 MB text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n "),
    (None, None),
    (None, "A text without an id, and nothing else"),
    (4, "Twice the same row, with all its words"),
    (4, "Twice the same row, with all its words"),
    (5, "One id"),
    (5, "with two texts"),
    (-6, "ÉCOLE école İı K K 日本語 🙂 a b c\x00d\x1fe\x85 f"),
    (7, "123 456 !?"),
    (2**62, LONG_TEXT),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(f"own {name}") for name in CLASHING_NAMES}
    return docs.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def assert_keeps_other_columns(result: DataFrame, replaced: Iterable[str] = ()) -> None:
    preserved_columns = [
        name for name in CLASHING_NAMES if name.lower() not in replaced
    ]
    actual = (
        result.select([f"`{name}`" for name in preserved_columns]).distinct().collect()
    )
    assert actual == [tuple(f"own {name}" for name in preserved_columns)]
    assert len({name.lower() for name in result.columns}) == len(result.columns)


def scan_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file()))


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
