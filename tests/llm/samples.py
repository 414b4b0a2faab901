"""Sample corpora and helpers for the corpus tests. All text is synthetic."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from reelrank.llm.tables import CORPUS_SCHEMAS
from tests.helpers import to_arrow_table

TEXT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": "ka ki ku mo na no ra ri shi ta to tsu wa yo".split(),
    "bb": "ber ch ein en er ge heit lich sch st ung ver ü ß".split(),
    "cc": "ва го де ка ли ми но пре ро ст ть че".split(),
    "dd": "xq zj qx vz jx fq pz dj".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 345 !!!",
    "it's  we'll\n\nthey'RE \r\n x\u00a0y \u3000z\x1c\x85 \u2028 a",
    "İstanbul ǅ e\u0301 \U0001f600\U0001f600 漢字かな \x00 <|endoftext|>",
    "a" * 20_000,
]

# Names that collide with columns created by the operators.
CONFLICTING_COLUMN_NAMES = """
    block bucket content count digest fit group hash held_out host is_bad kept kind length n_tokens
    others owner part pattern place position rejected replacements row scan score segment size
    spans start text_hash token_ids tokens verdict
""".split()


def words(rng: Random, n_words: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, n_words, language))


def write_corpus_table(data_dir: Path, table: str, rows: Iterable[Sequence]) -> str:
    """Write a corpus table with an extra column per conflicting name and return ``data_dir``."""
    arrow_table = to_arrow_table(rows, StructType.fromDDL(CORPUS_SCHEMAS[table]))
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.repeat("extra", len(arrow_table))
        )
    pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dictionary indexed by the ``key`` column, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer vocabulary under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def compute_expected_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: node for node in ids}
    while any(components[left] != components[right] for left, right in edges):
        for left, right in edges:
            components[left] = components[right] = min(
                components[left], components[right]
            )
    return components
