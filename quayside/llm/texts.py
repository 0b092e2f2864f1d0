"""Running a function over the texts of a table, batch by batch, on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def text_rows(docs: DataFrame, compute: Callable[[list[str]], list], fields: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, then the columns `compute` makes of the texts of a batch.

    `fields` declares those columns as a schema string. A null text is passed on as an empty one.
    Only the id and the text leave the table, so other columns may have any name.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute([text or "" for text in batch.column(1).to_pylist()])
            columns = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(made, list(arrow)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


class Memo(dict):
    """A dictionary that fills itself from `make`; cleared whenever it reaches `size` entries."""

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.make(key)
        return value
