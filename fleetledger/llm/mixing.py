"""Mixing sources to target weights by Efraimidis-Spirakis sampling (2006), with built-in functions only.

A source's target is met by as many complete epochs as fit, and then by a weighted sample without replacement: each
document draws an exponential key divided by its quality, and documents are taken in key order until the running sum of
their sizes reaches what is left of the target.

That order is never sorted as a whole, since one source may hold much of the corpus. Sizes are summed by ranges of keys,
and only the range in which the running sum crosses the budget is opened into finer ones, down to one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fleetledger.llm.columns import placeholder_column_names
from fleetledger.operators.keyed import lookup_join
from fleetledger.operators.positions import number_rows
from fleetledger.sources.scratch import materialize, materialize_with_metrics

_RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")
_QUALITY_RANGE = (1e-9, 1e9)

# Ever finer cells of the order by key and row. Rows that tie on the key are summed in lots before any is sorted.
_BUCKET_LEVELS = (
    {"coarse": "floor(log_key * 256)"},
    {"fine": "floor(log_key * 1048576)"},
    {"log_key": "log_key", "lot": "shiftright(row, 16)"},
    {"row": "row"},
)


def word_count(text: Column) -> Column:
    """How many runs of characters ASCII white space separates; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def plain_text_score(text: Column) -> Column:
    """A cheap quality weight: 1 for plain prose, and a half when one character in twenty is a mark-up symbol."""
    symbols = octet_length(text) - octet_length(
        regexp_replace(text, r"[#$%&*|!<>{}=~^]+", "")
    )
    return 1 / (1 + 20 * symbols / greatest(octet_length(text), lit(1)))


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """``source`` and ``weight``: the sources by code point, null last, are given the cycle's weights in turn."""
    sources = docs.select(docs[source_column].alias("source")).distinct()
    ranked = number_rows(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    ).rows
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source",
        get(weights, (col("row_pos") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column,
    identity: Sequence[Column | str],
    keep: Sequence[str] | None = None,
    source_column: str = "source",
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The ``keep`` columns (by default all) with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    The sources divide ``share`` of all sizes by their ``weights`` (``source``, ``weight``). No target exceeds
    ``max_epochs`` times its source's size; the excess is shared out again. ``taken`` is ``copies`` times ``size``, and
    sums to within half a document of each target. Keys are drawn from the ``identity`` columns and the seed, so reruns
    agree however the rows are partitioned.

    A null source is a source of its own, and one without a positive weight gets nothing. A row of size 0 or null is
    never taken. A quality that is null or not positive puts a row last. Repeated rows draw the same key and are taken
    one by one. Kept columns with the names of the results are replaced; an empty table gives an empty result.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            f"need a share of at least 0 and at least one epoch, not {share} and {max_epochs}"
        )
    slots = placeholder_column_names(docs)
    kept = {
        slot: name
        for slot, name in zip(slots, docs.columns)
        if name.lower() not in _RESULT_COLUMNS and (keep is None or name in keep)
    }
    drawn = docs.select(
        "*",
        _null_safe_source_key(docs[source_column]),
        greatest(size.cast("bigint"), lit(0)),
        _log_sampling_key(identity, quality, seed),
        monotonically_increasing_id(),
    ).toDF(*slots, "origin", "size", "log_key", "row")
    rows = materialize(drawn.select(*kept, "origin", "size", "log_key", "row"))

    targets = _compute_source_targets(rows, weights, share, max_epochs)
    decisions = materialize(
        targets.drop("room").join(_find_cutoff_rows(rows, targets), "origin", "left")
    )
    sampled = "(log_key, row) < (last_key AS log_key, last_row AS row) OR row = last_row AND last_fits"
    copies = expr(f"IF(size > 0, epochs + IF({sampled}, 1, 0), 0)").cast("int")
    planned = lookup_join(rows, decisions, ["origin"]).withColumn("copies", copies)
    return planned.selectExpr(*kept, *_RESULT_COLUMNS[:-1], "copies * size").toDF(
        *kept.values(), *_RESULT_COLUMNS
    )


def repeat_by_epoch(plan: DataFrame) -> DataFrame:
    """The mix itself: each row of a plan once for each of its ``copies``, numbered from 1 in ``epoch``."""
    return plan.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(1), "copies"))
    )


def _null_safe_source_key(source: Column) -> Column:
    """The source as a join key under which nulls match each other."""
    return struct(source.cast("string").alias("source"))


def _log_sampling_key(
    identity: Sequence[Column | str], quality: Column, seed: int
) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *identity), 12) + 0.5) / 2.0**52
    lowest, highest = map(lit, _QUALITY_RANGE)
    weight = least(greatest(nanvl(quality.cast("double"), lowest), lowest), highest)
    return log2(-log(uniform) / weight)


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Each source's ``target``, the complete ``epochs`` in it and the ``room`` that they leave."""
    stated = weights.groupBy(
        _null_safe_source_key(weights["source"]).alias("origin")
    ).agg(F.max("weight").alias("weight"))
    sizes = rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources, measured = materialize_with_metrics(
        sizes.join(stated, "origin", "left").withColumn(
            "weight", expr("greatest(CAST(weight AS DOUBLE), 0D)")
        ),
        total="nvl(sum(source_size), 0)",
    )
    ceiling = col("source_size") * max_epochs
    offered = lit(0.0)
    capped = -1
    while True:
        full = offered >= ceiling
        now_capped, spent, open_weight = sources.agg(
            count_if(full),
            F.sum(when(full, ceiling).otherwise(0)),
            F.sum(when(~full, col("weight"))),
        ).first()
        if now_capped <= capped or not open_weight:
            break
        capped = now_capped
        offered = col("weight") * float(share * measured["total"] - spent) / open_weight
    return sources.select(
        "origin", "source_size", least(offered, ceiling).alias("target")
    ).selectExpr(
        "*",
        "nvl(floor(try_divide(target, source_size)), 0) AS epochs",
        "target - epochs * source_size AS room",
    )


def _find_cutoff_rows(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, the row at which the running sum passes its room, and whether at least half of it fits."""
    cells = {
        name: expr(cell) for level in _BUCKET_LEVELS for name, cell in level.items()
    }
    sized = (
        rows.select("origin", "size", "log_key", "row")
        .filter("size > 0")
        .withColumns(cells)
    )
    crossing = targets.select("origin", "room")
    opened = ["origin"]
    for level in _BUCKET_LEVELS:
        inside = lookup_join(sized, crossing.select(*opened, "room"), opened)
        opened = [*opened, *level]
        summed = inside.groupBy(*opened, "room").agg(F.sum("size").alias("held"))
        running = F.sum("held").over(Window.partitionBy("origin").orderBy(*level))
        left = summed.withColumn("room", col("room") - (running - col("held")))
        crossing = materialize(left.filter("room >= 0 AND room < held"))
    return crossing.selectExpr(
        "origin",
        "log_key AS last_key",
        "row AS last_row",
        "2 * room >= held AS last_fits",
    )
