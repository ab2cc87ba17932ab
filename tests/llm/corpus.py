"""Small test corpora. All words, addresses and numbers in them are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from innkeep.sources.scratch import materialize

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
LABELS = pa.schema({"doc_id": "int64", "quality": "int32"})

SYLLABLES = {
    "north": "ska tor vik hel bjø rn og en fjo rd ga".split(),
    "south": "la mi ño ra ci ón que so te a en".split(),
    "east": "ко ла ми ст ра но ве ть и по".split(),
}
ODD_TEXTS = [None, "", " \t\r\n\v\f", "12 345 ?!", "\0", "😀", "a b c", "x" * 20_000]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of the text, with random words dropped or replaced by one or two."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = [f"edit{rng.randrange(10**6)}"] * rng.randrange(3)
    return " ".join(words)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples. Omitted trailing columns are filled with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema=DOCUMENTS, partitions=3):
    return materialize(
        spark.createDataFrame(make_arrow_table(rows, schema)).repartition(partitions)
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def write_corpus(directory, documents=(), embeddings=(), labels=()):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(documents, DOCUMENTS), directory / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(embeddings, EMBEDDINGS), directory / "embeddings.parquet"
    )
    pq.write_table(make_arrow_table(labels, LABELS), directory / "labels.parquet")
    return directory


def find_connected_components(ids, edges):
    """Map each id to its degree and the smallest id in its connected component."""
    neighbours = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(ids):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = root
                queue += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}
