"""Brewery versions across runs: current snapshot, history, lifecycle and changes.

Runs are ordered by their `started_at` in the run log, so a backfill or a manual
rerun takes its place by when it ran. Within a run, a brewery is represented by
its row with the latest `landed_at`, then highest page, then highest position.
A complete run is one whose configuration sets no `max_pages` cap.

The run log is one row per run; it is sent to every task when it is joined to the
feed, which would otherwise be dealt out by run, a few large ones to a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import normal_key, parse_number, with_normal_lookup
from strata.operators.transforms import latest_per_key
from strata.schema import ATTRIBUTE_FIELDS, SOURCE_FIELDS


def is_complete(conf: Column) -> Column:
    """A run's listing is complete unless its configuration caps the pages."""
    return F.get_json_object(conf, "$.max_pages").isNull()


def run_info(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run holding feed rows: start, logical date, completeness, order.

    `prev_complete` and `next_complete` link each complete run to its neighbours;
    `recent` marks runs started no earlier than the latest complete run (none without one). The
    windows here run over the run log only (one row per run).
    """
    present = feed.select("run_id").distinct()
    r = runs.join(present, "run_id").select(
        "run_id", "logical_date", "started_at", is_complete(F.col("conf")).alias("complete"))
    w_all = Window.partitionBy(F.lit(0))
    w_c = Window.partitionBy("complete").orderBy("started_at", "run_id")
    latest_complete = F.max(F.when(F.col("complete"), F.col("started_at"))).over(w_all)
    return r.select(
        "*",
        F.when(F.col("complete"), F.lag("run_id").over(w_c)).alias("prev_complete"),
        F.when(F.col("complete"), F.lead("run_id").over(w_c)).alias("next_complete"),
        F.coalesce(F.col("started_at") >= latest_complete, F.lit(False)).alias("recent"),
    )


def run_rows(feed: DataFrame, *given: str) -> DataFrame:
    """One row per brewery and run: its latest landed row (whole row). `given` names columns that follow from these two."""
    return latest_per_key(feed, ["id", "run_id", *given], ["landed_at", "page", "pos"])


def appearances(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Each brewery's row per run with the run's start, logical date and completeness.

    The feed is dealt out by brewery once: repeats within a run are dropped there, and
    windows over a brewery's appearances find them in one place.
    """
    return run_rows(feed.repartition("id")).join(F.broadcast(run_info(feed, runs)), "run_id")


def current_snapshot(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The current directory: one row per brewery, its newest version, typed coordinates.

    `last_run_id` is the run of that version; `is_active` is true when the
    brewery is listed in the latest complete run or any run started after it.
    The newest row is picked by a grouped max, aggregated before the shuffle.
    """
    return current_rows_text(feed, runs).withColumns({
        "longitude": parse_number(F.col("longitude")),
        "latitude": parse_number(F.col("latitude")),
    })


def newest_versions(feed: DataFrame, runs: DataFrame, fields=ATTRIBUTE_FIELDS) -> DataFrame:
    """Each brewery's newest row as landed, `id, newest, is_active`.

    The struct `newest` starts with what makes a row newer (its run's start, landing time,
    page and position), so the greatest of several is the newest listing.
    """
    info = run_info(feed, runs).select("run_id", "started_at", "recent")
    rows = feed.join(F.broadcast(info), "run_id")
    newest = F.max(F.struct("started_at", "landed_at", "page", "pos", "run_id", *fields)).alias("newest")
    return rows.groupBy("id").agg(newest, F.max("recent").alias("is_active"))


def current_rows_text(feed: DataFrame, runs: DataFrame, fields=ATTRIBUTE_FIELDS) -> DataFrame:
    """Like `current_snapshot`, but coordinates stay as landed text; only the given fields are read and moved."""
    return newest_versions(feed, runs, fields).select("id", *[F.col(f"newest.{c}").alias(c) for c in fields],
                                                      F.col("newest.run_id").alias("last_run_id"), "is_active")


def recent_rows(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The feed's rows since the latest complete run: all that current breweries can need.

    The smallest and largest run id of these runs go to the scan as a filter.
    """
    recent = run_info(feed, runs).where("recent").agg(F.min("run_id").alias("a"), F.max("run_id").alias("b")).first()
    return feed.limit(0) if recent.a is None else feed.where(F.col("run_id").between(recent.a, recent.b))


def current_directory(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The active rows of `current_snapshot`, read from the recent runs alone.

    An active brewery is listed in the latest complete run or a later one, and so is
    its newest row, so older runs are never scanned.
    """
    return active(current_snapshot(recent_rows(feed, runs), runs))


def active(snapshot: DataFrame) -> DataFrame:
    """Breweries of a snapshot still listed (`is_active`)."""
    return snapshot.where(F.col("is_active"))


def _changed(a_prefix: str, b_prefix: str, fields=ATTRIBUTE_FIELDS) -> list[Column]:
    """Per field, whether two rows differ as exact text (null equal to null)."""
    return [~F.col(f"{a_prefix}{f}").eqNullSafe(F.col(f"{b_prefix}{f}")) for f in fields]


def _with_previous(app: DataFrame, fields=ATTRIBUTE_FIELDS) -> DataFrame:
    """Each appearance with the previous appearance's fields (`prev_<f>`) and a `first` flag."""
    w = Window.partitionBy("id").orderBy("started_at", "run_id")
    cols = {f"prev_{f}": F.lag(f).over(w) for f in fields}
    cols["first"] = F.row_number().over(w) == 1
    return app.withColumns(cols)


def history_versions(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Slowly changing history: one row per brewery version with its validity interval.

    A version starts at the first appearance and at each appearance whose fifteen
    attribute fields differ from the previous appearance; absences do not end it.
    """
    app = _with_previous(appearances(feed, runs))
    diff = F.lit(False)
    for d in _changed("", "prev_"):
        diff = diff | d
    starts = app.where(F.col("first") | diff)
    w = Window.partitionBy("id").orderBy("started_at", "run_id")
    return starts.select(
        "id",
        F.row_number().over(w).cast("int").alias("version_no"),
        F.col("started_at").alias("valid_from"),
        F.lead("started_at").over(w).alias("valid_to"),
        F.lead("started_at").over(w).isNull().alias("is_current"),
        *ATTRIBUTE_FIELDS,
    )


def lifecycle(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per brewery: first and last listed, runs listed in, and number of versions."""
    app = _with_previous(appearances(feed, runs))
    diff = F.lit(False)
    for d in _changed("", "prev_"):
        diff = diff | d
    return app.groupBy("id").agg(
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
        F.count(F.lit(1)).alias("runs_seen"),
        F.count_if(F.col("first") | diff).cast("int").alias("versions"),
    )


def type_transitions(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Moves between normalised types across consecutive appearances of each brewery."""
    w = Window.partitionBy("id").orderBy("started_at", "run_id")
    app = with_normal_lookup(appearances(feed, runs).select("id", "run_id", "started_at", "brewery_type"),
                             ["brewery_type"], normal_key, "k_").select(
        "id", "run_id", "started_at", F.col("k_brewery_type").alias("t"))
    moves = app.select("id", F.lag("t").over(w).alias("from_type"), F.col("t").alias("to_type"),
                       (F.row_number().over(w) > 1).alias("has_prev"))
    moves = moves.where(F.col("has_prev") & ~F.col("from_type").eqNullSafe(F.col("to_type")))
    return moves.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("id").alias("breweries"))


def field_change_frequency(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per attribute field: changes between consecutive appearances, and breweries changed."""
    app = _with_previous(appearances(feed, runs))
    flags = app.where(~F.col("first")).select(
        "id", *[d.alias(f) for f, d in zip(ATTRIBUTE_FIELDS, _changed("", "prev_"))])
    per_id = flags.groupBy("id").agg(*[F.count_if(F.col(f)).alias(f) for f in ATTRIBUTE_FIELDS])
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("n")) for f in ATTRIBUTE_FIELDS]))
    long = per_id.select(stack.alias("s")).select("s.field", "s.n")
    totals = long.groupBy("field").agg(
        F.sum("n").cast("long").alias("changes"),
        F.count_if(F.col("n") > 0).alias("breweries_changed"))
    fields = feed.sparkSession.createDataFrame([(f,) for f in ATTRIBUTE_FIELDS], "field string")
    return fields.join(totals, "field", "left").select(
        "field", F.coalesce("changes", F.lit(0)).alias("changes"),
        F.coalesce("breweries_changed", F.lit(0)).alias("breweries_changed"))


def snapshot_diff(feed: DataFrame, runs: DataFrame, run_a: int | None = None,
                  run_b: int | None = None) -> DataFrame:
    """Breweries added, removed and changed between runs A and B, with the changed fields.

    By default B is the latest-started complete run and A the complete run before it;
    with fewer than two complete runs there is nothing to compare, and no rows.
    """
    if run_a is None or run_b is None:
        info = run_info(feed, runs).where("complete").orderBy(F.desc("started_at"), F.desc("run_id"))
        last_two = [r.run_id for r in info.select("run_id").limit(2).collect()]
        if len(last_two) < 2:
            return feed.limit(0).select("id", F.lit("").alias("change"), F.array().cast("array<string>").alias("changed_fields"))
        run_b, run_a = last_two
    rows = run_rows(feed.where(F.col("run_id").isin(int(run_a), int(run_b))))
    a = rows.where(F.col("run_id") == int(run_a)).select(
        "id", *[F.col(f).alias(f"a_{f}") for f in ATTRIBUTE_FIELDS], F.lit(True).alias("in_a"))
    b = rows.where(F.col("run_id") == int(run_b)).select(
        "id", *[F.col(f).alias(f"b_{f}") for f in ATTRIBUTE_FIELDS], F.lit(True).alias("in_b"))
    j = a.join(b, "id", "full")
    names = F.array(*[F.when(d, F.lit(f)) for f, d in zip(ATTRIBUTE_FIELDS, _changed("a_", "b_"))])
    changed = F.filter(names, lambda x: x.isNotNull())
    change = (F.when(F.col("in_a").isNull(), "added")
              .when(F.col("in_b").isNull(), "removed")
              .when(F.size(changed) > 0, "changed"))
    out = j.select("id", change.alias("change"),
                   F.when(F.col("in_a").isNotNull() & F.col("in_b").isNotNull(), changed)
                   .otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    return out.where(F.col("change").isNotNull())


def churn_by_state(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per complete run and normalised state: breweries listed, newly added and removed."""
    info = F.broadcast(run_info(feed, runs).where("complete").select("run_id", "prev_complete", "next_complete"))
    rows = feed.select("id", "run_id", "landed_at", "page", "pos", "state").join(F.broadcast(info.select("run_id")), "run_id")
    app = with_normal_lookup(run_rows(rows).select("id", "run_id", "state"), ["state"], normal_key, "k_", feed)
    app = app.select("id", "run_id", F.col("k_state").alias("state")).join(info, "run_id")
    prev_ids = app.select("id", F.col("run_id").alias("prev_complete"), F.lit(True).alias("was_there"))
    cur = app.join(prev_ids, ["id", "prev_complete"], "left").select(
        "run_id", "state", F.lit(1).alias("listed"), F.col("was_there").isNull().cast("int").alias("added"), F.lit(0).alias("removed"))
    next_ids = app.select("id", F.col("run_id").alias("next_complete"), F.lit(True).alias("stays"))
    gone = (app.where(F.col("next_complete").isNotNull())
            .join(next_ids, ["id", "next_complete"], "left_anti")
            .select(F.col("next_complete").alias("run_id"), "state", F.lit(0).alias("listed"), F.lit(0).alias("added"),
                    F.lit(1).alias("removed")))
    # one aggregation over all contributions, so a null state is one group like any other
    sums = cur.unionByName(gone).groupBy("run_id", "state").agg(*(F.sum(c).alias(c) for c in ("listed", "added", "removed")))
    firsts = info.select("run_id", F.col("prev_complete").isNotNull().alias("run_has_prev"))
    return sums.join(firsts, "run_id").select(
        "run_id", "state", "listed", *(F.when(F.col("run_has_prev"), F.col(c)).alias(c) for c in ("added", "removed")))


def normal_counts_per_run(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, normalised type and state: distinct breweries, each by its latest row."""
    rows = run_rows(feed.select("id", "run_id", "landed_at", "page", "pos", "brewery_type", "state"))
    rows = with_normal_lookup(rows, ["brewery_type", "state"], spellings=feed).select(
        "run_id", F.col("n_brewery_type").alias("brewery_type"), F.col("n_state").alias("state"))
    return rows.groupBy("run_id", "brewery_type", "state").agg(F.count(F.lit(1)).alias("breweries"))


def gold_daily_counts(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The gold question per landed run: distinct breweries per normalised type and state."""
    counts = normal_counts_per_run(feed, runs)
    return counts.join(runs.select("run_id", "logical_date"), "run_id").select(
        "run_id", "logical_date", "brewery_type", "state", "breweries")


def late_page_impact(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Gold groups of each run whose counts change when rows landed over a day after its start are left out.

    Groups are those of the gold stage: values as landed, `''` as null. Returns `run_id,
    brewery_type, state, qty_brewery_type_location, qty_on_time`.
    """
    started = runs.select("run_id", "started_at")
    on_time = F.col("landed_at") <= F.col("started_at") + F.expr("INTERVAL 24 HOURS")
    rows = feed.select("run_id", "landed_at", *(F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("brewery_type", "state"))).join(started, "run_id")
    counts = rows.where("brewery_type IS NOT NULL").groupBy("run_id", "brewery_type", "state").agg(
        F.count(F.lit(1)).alias("qty_brewery_type_location"), F.count_if(on_time).alias("qty_on_time"))
    return counts.where("qty_on_time < qty_brewery_type_location")


def gold_day_over_day(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per complete run and group: count, the previous complete run's count, and the change."""
    info = run_info(feed, runs).where("complete").select("run_id", "prev_complete", "next_complete")
    counts = normal_counts_per_run(feed.join(info.select("run_id"), "run_id"), runs).join(info, "run_id")
    cur = counts.select("run_id", "brewery_type", "state", "breweries")
    shifted = counts.where(F.col("next_complete").isNotNull()).select(
        F.col("next_complete").alias("p_run_id"), F.col("brewery_type").alias("p_brewery_type"),
        F.col("state").alias("p_state"), F.col("breweries").alias("prev_n"))
    keys = ["run_id", "brewery_type", "state"]
    j = cur.join(shifted, [F.col(k).eqNullSafe(F.col(f"p_{k}")) for k in keys], "full").select(
        *[F.coalesce(F.col(k), F.col(f"p_{k}")).alias(k) for k in keys], "breweries", "prev_n")
    j = j.join(info.select("run_id", F.col("prev_complete").isNotNull().alias("has_prev")), "run_id")
    prev = F.when(F.col("has_prev"), F.coalesce("prev_n", F.lit(0)))
    return j.select("run_id", "brewery_type", "state",
                    F.coalesce("breweries", F.lit(0)).alias("breweries"),
                    prev.cast("long").alias("previous"),
                    (F.coalesce("breweries", F.lit(0)) - prev).cast("long").alias("delta"))


def type_mix_trend(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per complete run: each normalised type's share of the run's distinct breweries."""
    info = run_info(feed, runs).where("complete").select("run_id", "logical_date")
    counts = normal_counts_per_run(feed.join(info.select("run_id"), "run_id"), runs)
    by_type = counts.groupBy("run_id", "brewery_type").agg(F.sum("breweries").alias("breweries"))
    totals = by_type.groupBy("run_id").agg(F.sum("breweries").alias("total"))
    return by_type.join(totals, "run_id").join(info, "run_id").select(
        "run_id", "logical_date", "brewery_type", F.col("breweries").cast("long").alias("breweries"),
        (F.col("breweries") / F.col("total")).alias("share"))


LOCATION_FIELDS = ["address_1", "city", "state", "postal_code", "longitude", "latitude"]


def address_change_log(feed: DataFrame, runs: DataFrame, fields=LOCATION_FIELDS) -> DataFrame:
    """Per brewery and run, each location field that changed since its previous appearance,
    with the old and new text, for geocoding review."""
    app = _with_previous(appearances(feed, runs), fields).where(~F.col("first"))
    changes = F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"prev_{f}")),
               F.struct(F.lit(f).alias("field"), F.col(f"prev_{f}").alias("old_value"), F.col(f).alias("new_value")))
        for f in fields])
    return app.select("id", "run_id", "started_at", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")) \
        .select("id", "run_id", "started_at", "c.field", "c.old_value", "c.new_value")
