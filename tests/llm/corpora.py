"""Small test corpora and simple reference implementations. All texts are synthetic."""

import os
import random
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.tokens import get_tokenizer_path

requires_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabularies' folder",
)

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key doc node root line lines place bucket count found bytes starts a.b".split()
)

_SYLLABLES = (
    "ba con de el fi gor hu in ja kel lo mun ne or pa qui ro sen tu ver é".split()
)
_STOPWORDS = "the of and to a in is that for with".split()


def generate_text(seed: int, num_words: int = 80, line_words: int | None = None) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = (
            rng.choice(_STOPWORDS)
            if position % 3 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        separator = "\n" if line_words and position % line_words == 0 else " "
        parts.append(word + ("." if position % 11 == 0 else "") + separator)
    return "".join(parts).rstrip()


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:index], word, *words[index + 1 :]])


EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\r\n\v\f "),
    (None, generate_text(9003)),
    (None, None),
    (9004, generate_text(9004, line_words=20)),
    (9004, generate_text(9004, line_words=20)),
    (9005, generate_text(9005)),
    (9005, generate_text(9006)),
    (
        -9007,
        "Ünï\u00a0cödé İß 漢字かな 🙂🙂 e\u0301\x00 <|endoftext|>\r\n\n  it's 42\u2003x\n",
    ),
    (2**62, generate_text(9008, 30_000, line_words=5000)),
    (9009, "x" * 3000),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text) pairs in a few partitions, adding ``COLLIDING_COLUMNS``."""
    docs = make_df(spark, "doc_id long, text string", rows).coalesce(3)
    return docs.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def make_text_batch(texts: Iterable[str | None]) -> RaggedArray:
    return RaggedArray.of_binary(pa.array(texts, pa.string()).cast(pa.binary()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus_position(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def brute_force_components(items: Iterable, has_edge: Callable) -> dict:
    """Map each distinct item to its connected component by comparing all pairs."""
    components = {item: frozenset([item]) for item in items}
    for a, b in combinations(list(components), 2):
        if b not in components[a] and has_edge(a, b):
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
