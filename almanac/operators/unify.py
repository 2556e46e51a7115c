"""Schema unification of era tables: superset of columns, alignment, UNION ALL.

Eras carry different columns (T1 lacks the minimum, maximum and mean; T2 lacks the mean).  The
superset keeps names in first-seen order; aligning projects a table onto it, padding absent columns
with typed nulls; the union keeps every row.  All three work on the logical plan only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def superset_schema(frames: Iterable[DataFrame | StructType]) -> StructType:
    """Merge column lists in first-seen order, case-sensitively; the first type seen wins."""
    seen: dict[str, StructField] = {}
    for frame in frames:
        schema = frame if isinstance(frame, StructType) else frame.schema
        for fld in schema.fields:
            if fld.name not in seen:
                seen[fld.name] = StructField(fld.name, fld.dataType, True)
    return StructType(list(seen.values()))


def align(df: DataFrame, target: StructType | Sequence[str]) -> DataFrame:
    """Project ``df`` onto ``target``: reorder, pad absent columns with typed nulls, drop the rest.

    Aligning an aligned table changes nothing.
    """
    present = set(df.columns)
    if not isinstance(target, StructType):
        return df.select(*[F.col(n) if n in present else F.lit(None).alias(n) for n in target])
    cols = []
    for fld in target.fields:
        if fld.name in present:
            cols.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
        else:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def union_all(frames: Sequence[DataFrame], target: StructType | None = None) -> DataFrame:
    """UNION ALL of aligned frames; duplicates are kept."""
    if not frames:
        raise ValueError("nothing to union")
    target = target or superset_schema(frames)
    aligned = [align(df, target) for df in frames]
    result = aligned[0]
    for df in aligned[1:]:
        result = result.unionByName(df)
    return result
