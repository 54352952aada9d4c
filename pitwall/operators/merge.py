"""Keyed merges on partitioned Parquet tables.

Parquet has no MERGE, so a merge is a pair of joins followed by a dynamic
partition overwrite:

1. Reject the source when two of its rows match one stored row.
2. If the table is missing, the source is written as a new partitioned table.
3. Only the stored partitions holding source rows are read (the partition
   column is part of the key or a pure function of it, so no match can live elsewhere).
4. Matched stored rows take the source's values; unmatched stored rows stay;
   unmatched source rows are inserted. Keys compare with ``=``, so a null key
   never matches and is always inserted.
5. The merged rows overwrite exactly the touched partitions; every other
   partition keeps its files.

Partition values are matched null-safely, so source rows with a null partition
value rewrite the null partition together with its stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.tables import Lakehouse, TableSpec


class DuplicateSourceKeyError(RuntimeError):
    """Two source rows match one stored row; the merge changes nothing."""


def _keys_of(df: DataFrame, key: Sequence[str], tag: str) -> DataFrame:
    """The key columns of ``df`` under private names, so joins never confuse sides."""
    return df.select([F.col(k).alias(f"__{tag}_{k}") for k in key])


def _key_match(left: DataFrame, right: DataFrame, key: Sequence[str], tag: str) -> Column:
    cond = None
    for k in key:
        c = left[k] == right[f"__{tag}_{k}"]
        cond = c if cond is None else cond & c
    return cond


def _matched_keys(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys of stored rows that a source row matches, once per stored row, as ``_keys_of``
    names them. A source is small next to its table, so it is brought to the stored rows and
    only the matches travel further."""
    skeys = _keys_of(source, key, "s")
    return _keys_of(target.join(skeys, _key_match(target, skeys, key, "s"), "left_semi"), key, "t")


def ambiguous_source_keys(target: DataFrame, source: DataFrame,
                          key: Sequence[str]) -> DataFrame:
    """Keys held by two or more source rows that also match a stored row."""
    dup = source.groupBy(*key).count().where(F.col("count") > 1)
    return _matched_keys(target, dup, key).distinct().select(
        [F.col(f"__t_{k}").alias(k) for k in key])


def check_unambiguous(target: DataFrame, source: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateSourceKeyError`` when two source rows match one stored row.

    The source alone is checked first: when no key repeats in it (the usual
    case), no stored row can be matched twice and the table is not read.
    """
    repeated = source.groupBy(*key).count().where(F.col("count") > 1)
    for k in key:
        repeated = repeated.where(F.col(k).isNotNull())
    if repeated.isEmpty():
        return
    bad = ambiguous_source_keys(target, source, key)
    if not bad.isEmpty():
        sample = [r.asDict() for r in bad.limit(5).collect()]
        raise DuplicateSourceKeyError(
            f"several source rows match one stored row for key {list(key)}: {sample}")


def merge_all_columns(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows after an upsert that replaces matched rows whole.

    Each stored row matched by a source row becomes that source row; stored
    rows without a match stay; source rows without a match are inserted.
    Nothing is deleted. Both frames must have the same columns.
    """
    cols = source.columns
    tkeys = _matched_keys(target, source, key)
    # A source row appears once per stored row it replaces, once if it matches none.
    from_source = source.join(tkeys, _key_match(source, tkeys, key, "t"), "left").select(cols)
    skeys = _keys_of(source, key, "s")
    kept = target.join(skeys, _key_match(target, skeys, key, "s"), "left_anti").select(cols)
    return kept.unionByName(from_source)


def merge_selected_columns(target: DataFrame, source: DataFrame, key: Sequence[str],
                           update: Sequence[str], now: Column,
                           updated_col: str = "updated_date",
                           created_col: str | None = None) -> DataFrame:
    """Rows after a merge that updates only chosen columns of matched rows.

    A matched stored row takes the source's values of ``update`` (a source null
    sets null) and ``updated_col`` = ``now``, keeping its other columns. Unmatched
    stored rows stay. Unmatched source rows are inserted with ``updated_col`` null
    and, when given, ``created_col`` = ``now``. The match is flagged explicitly, so
    an update to null takes effect.
    """
    cols = target.columns
    s = source.select(*[F.col(k).alias(f"__s_{k}") for k in key],
                      *[F.col(c).alias(f"__s_{c}") for c in update],
                      F.lit(True).alias("__matched"))
    joined = target.join(s, _key_match(target, s, key, "s"), "left")
    matched = F.col("__matched").isNotNull()
    out_cols = []
    for c in cols:
        if c in update:
            out_cols.append(F.when(matched, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == updated_col:
            out_cols.append(F.when(matched, now).otherwise(F.col(c)).cast("timestamp").alias(c))
        else:
            out_cols.append(F.col(c))
    updated = joined.select(out_cols)
    tkeys = _matched_keys(target, source, key)
    inserted = source.join(tkeys, _key_match(source, tkeys, key, "t"), "left_anti")
    ins_cols = []
    for c in cols:
        if c == updated_col:
            ins_cols.append(F.lit(None).cast("timestamp").alias(c))
        elif created_col and c == created_col:
            ins_cols.append(now.cast("timestamp").alias(c))
        else:
            ins_cols.append(F.col(c))
    return updated.unionByName(inserted.select(ins_cols))


def touched_partitions(spec: TableSpec, stored_source: DataFrame, stored_target: DataFrame) -> DataFrame:
    """The stored rows living in partitions that the source touches.

    The touched partition values (one per partition, bounded by the layout) are
    turned into a literal filter, so the scan lists only those folders.
    """
    p = spec.partition
    values = [r[0] for r in stored_source.select(p).distinct().collect()]
    non_null = [v for v in values if v is not None]
    cond = F.col(p).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(p).isNull()
    return stored_target.where(cond)


def upsert(lake: Lakehouse, spec: TableSpec, source: DataFrame, key: Sequence[str]) -> None:
    """Upsert ``source`` into a partitioned table, replacing matched rows whole.

    Raises ``DuplicateSourceKeyError`` before writing anything when two source
    rows match one stored row. The staged source is computed once and reused by
    the partition lookup, the check and the write. A named load that is repeated
    merges nothing twice.
    """
    if lake.repeat_merge(spec):
        return
    stored_source = lake.to_stored(spec, source)
    if not lake.exists(spec):
        lake.write_merged(spec, stored_source)
        return
    with lake.kept(spec, stored_source) as rows:
        target = touched_partitions(spec, rows, lake.read_stored(spec))
        check_unambiguous(target, rows, key)
        lake.write_merged(spec, merge_all_columns(target, rows, key))


def merge_update(lake: Lakehouse, spec: TableSpec, source: DataFrame, key: Sequence[str],
                 update: Sequence[str], updated_col: str = "updated_date",
                 created_col: str | None = None) -> None:
    """Merge ``source`` into a partitioned table, updating only ``update`` columns
    of matched rows; see ``merge_selected_columns``. Stamp columns the source
    lacks are added empty."""
    if lake.repeat_merge(spec):
        return
    for field in spec.schema.fields:
        if field.name not in source.columns and field.name in (updated_col, created_col):
            source = source.withColumn(field.name, F.lit(None).cast(field.dataType))
    stored_source = lake.to_stored(spec, source)
    if not lake.exists(spec):
        ins = stored_source.withColumn(updated_col, F.lit(None).cast("timestamp"))
        if created_col:
            ins = ins.withColumn(created_col, lake.now())
        lake.write_merged(spec, ins.select(stored_source.columns))
        return
    with lake.kept(spec, stored_source) as rows:
        target = touched_partitions(spec, rows, lake.read_stored(spec))
        check_unambiguous(target, rows, key)
        lake.write_merged(spec, merge_selected_columns(target, rows, key, update, lake.now(),
                                                       updated_col=updated_col, created_col=created_col))
