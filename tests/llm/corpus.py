"""Small synthetic corpora for the tests."""

import os
import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row rank score label content block shard size piece starts lines spans set_id position _slice".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two  spaces,a comma.\nÉcole × ÷, l'été it's 'S 12,5\r\n\n end ",
    "no   break  　 x\u0085  y J̌ é, ΟΔΟΣ ΟΔΟΣ İ ß 日本語 🙂 \x00\x1c z",
    "a <|endoftext|> b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that texts do not share a phrase by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    records = (dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows)
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, records))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        frame(
            spark,
            EMBEDDINGS_SCHEMA,
            ({"vec_id": i, "embedding": vector} for i, vector in rows),
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    ).repartition(3)


def load_reference_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: Iterable[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
