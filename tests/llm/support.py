"""Small synthetic corpora and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import make_df, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "two  words\n",
    "It's a dog's life, isn't it?\n\n  We'll see...  ",
    "naïve café, straße. ÉTÉ été 中文没有空格 🙂🙃 é ΟΔΟΣ οδος",
    "no  break   em   wide　 　 next\x85  line \x1c  end",
    "zero\x00byte and \x01 mark \x01\x01 x",
    "before  <|endoftext|> after<|endoftext|>\n <|startoftext|>",
    "same line\nsame line\n \n \nother\nsame line\r\nsame line",
    "ha " * 400,
    "a" * 5000,
    "1234567890 12.5,3 a.b,c.,d .leading ,comma",
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """address block component content fingerprint first held_out id kept kept_text label length n_tokens n_words
    node offset piece predicted removed row score sequence_id start token_ids tokens _slice""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti".split()
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0] for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def documents(
    texts: Iterable[str | None], ids: Sequence[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs default to consecutive integers from 0."""
    rows = zip(ids, texts, strict=True) if ids is not None else enumerate(texts)
    return make_df("doc_id long, text string", rows).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples sorted by ``doc_id``."""
    return [
        row[1:]
        for row in sorted(
            collect_rows(df.select("doc_id", *columns)), key=lambda row: row[0]
        )
    ]


def read_sample_column(data_dir: str, table: str, column: str) -> dict[int, object]:
    """Read one column of a sample table into a dict keyed by ID, in ascending ID order."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        sorted(
            zip(
                arrow_table.column(0).to_pylist(),
                arrow_table[column].to_pylist(),
                strict=True,
            )
        )
    )
