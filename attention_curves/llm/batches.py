"""Arrow batches in and out of Spark tasks, the way the text operators use them."""

from __future__ import annotations

import pyarrow as pa

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary()}


def map_batches(df, make, schema: str):
    """Run a batch function over ``df``: ``schema`` is ``name type, ...`` of what it returns.

    ``make()`` is called once per task and returns the function, so that models
    and caches live as long as the task.  The function takes a record batch and
    returns one sequence per output column.
    """
    names, kinds = zip(*(field.split() for field in schema.split(", ")))

    def run(found):
        work = make()
        for batch in few_rows(found):
            columns = [c if isinstance(c, pa.Array) else pa.array(c, _ARROW[kind])
                       for c, kind in zip(work(batch), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=list(names))

    return df.mapInArrow(run, schema)


def few_rows(batches, rows: int = 1000):
    """The same rows in smaller batches, so that what a task unpacks at a time stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()  # Python workers outlive the task, and share their executor's memory


def texts_of(batch, column: str = "text") -> list[str]:
    """The texts of a batch; a null text counts as an empty one."""
    return [t or "" for t in batch.column(column).to_pylist()]


def utf8_of(batch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; a null text counts as an empty one."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


# Every byte of UTF-8 text: ASCII letters in lower case, digits and bytes beyond ASCII as they are, others as spaces.
_WORD_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()
