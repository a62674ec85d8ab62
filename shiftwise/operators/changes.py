"""The change log of a second shard of the events table.

Each change carries the full row image after the change (the last image for
a delete).  The current state of a row is the image of its highest
``change_id``: commit time and landing time may tie or arrive out of order,
the log position does not.  Taking the highest position is a ``max`` over a
struct led by ``change_id``, a partial aggregate, so the result does not
depend on arrival order and applying the same changes twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.columns import add_seconds, emp_key, seconds_between
from shiftwise.schema import EVENT_COLUMNS

VALID_OPS = ("insert", "update", "delete")


def latest_images(ch: DataFrame) -> DataFrame:
    """Per ``rec_id``: the final change_id, its op and its 30-column image."""
    payload = [c for c in EVENT_COLUMNS if c != "rec_id"]
    last = F.max(F.struct("change_id", "op", *payload)).alias("_last")
    return ch.groupBy("rec_id").agg(last).select(
        "rec_id", "_last.change_id", "_last.op", *[f"_last.{c}" for c in payload]
    )


def current_rows(latest: DataFrame) -> DataFrame:
    """Rows whose final change is not a delete, with the 30 event columns."""
    return latest.filter(F.col("op") != "delete").select(*EVENT_COLUMNS)


def apply_event_changes(ev: DataFrame, ch: DataFrame) -> DataFrame:
    """Upsert the latest image of every changed row into the events table
    and remove rows whose final change is a delete.

    Unchanged rows pass through; the join on ``rec_id`` keeps only the ids
    of changed rows on its build side.
    """
    latest = latest_images(ch)
    untouched = ev.join(latest.select("rec_id"), "rec_id", "left_anti")
    return untouched.select(*EVENT_COLUMNS).unionByName(current_rows(latest))


def late_changes(ch: DataFrame, max_lag_s: int = 3600) -> DataFrame:
    """Changes that landed more than ``max_lag_s`` seconds after their commit,
    with their lag rounded down to whole seconds."""
    late = ch.filter(F.col("ingested_at") > add_seconds("change_ts", max_lag_s))
    return late.select("change_id", "rec_id", "op", "change_ts", "ingested_at",
                       seconds_between("change_ts", "ingested_at").alias("lag_s"))


def change_feed_issues(ch: DataFrame) -> DataFrame:
    """Changes that cannot be applied cleanly, with the first issue found.

    'bad_op' (not exactly insert/update/delete), 'landed_before_commit',
    'after_delete' (an earlier delete of the row exists), 'no_insert' (an
    update or delete with no earlier insert), 'double_insert' (an insert
    after an earlier insert).  Per-row facts are aggregated per ``rec_id``
    and joined back, so a row with very many changes is still combined
    map-side.
    """
    firsts = ch.groupBy("rec_id").agg(
        F.min(F.when(F.col("op") == "delete", F.col("change_id"))).alias("_first_delete"),
        F.min(F.when(F.col("op") == "insert", F.col("change_id"))).alias("_first_insert"),
    )
    joined = ch.select("change_id", "rec_id", "op", "change_ts", "ingested_at").join(firsts, "rec_id")
    cid = F.col("change_id")
    earlier_insert = F.coalesce(F.col("_first_insert") < cid, F.lit(False))
    issue = (
        F.when(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)), "bad_op")
        .when(F.col("ingested_at") < F.col("change_ts"), "landed_before_commit")
        .when(F.coalesce(F.col("_first_delete") < cid, F.lit(False)), "after_delete")
        .when(F.col("op").isin("update", "delete") & ~earlier_insert, "no_insert")
        .when((F.col("op") == "insert") & earlier_insert, "double_insert")
    )
    return joined.select("change_id", "rec_id", issue.alias("issue")).filter(F.col("issue").isNotNull())


def change_audit(before: DataFrame, after: DataFrame, key: str = "rec_id") -> DataFrame:
    """Every value that differs between two versions of a table.

    One row per (key, column): 'update' when the key is in both versions and
    the values differ (NULL-safe), 'insert' for each non-NULL value of a key
    only the new version has.  Values are rendered as text.
    """
    cols = [c for c in after.columns if c != key]
    b = before.select(key, *[F.col(c).alias(f"_old_{c}") for c in cols], F.lit(True).alias("_in_old"))
    a = after.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = a.join(b, key, "left")
    typed = {c: after.schema[c].dataType for c in cols}

    def text(prefix: str, c: str):
        v = F.col(f"{prefix}{c}")
        if typed[c].simpleString().startswith("timestamp"):
            # The wall-clock value's own text: no session time zone is involved.
            return F.substring(v.cast("string"), 1, 19)
        return v.cast("string")

    inserted = F.col("_in_old").isNull()
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                text("_old_", c).alias("old_value"),
                text("_new_", c).alias("new_value"),
                F.when(inserted, F.col(f"_new_{c}").isNotNull())
                .otherwise(~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")))
                .alias("keep"),
            )
            for c in cols
        ]
    )
    return (
        joined.select(key, F.when(inserted, "insert").otherwise("update").alias("change"),
                      F.explode(F.filter(entries, lambda e: e["keep"])).alias("e"))
        .select(key, "e.column_name", "change", "e.old_value", "e.new_value")
    )


def event_history(ch: DataFrame) -> DataFrame:
    """What each event looked like from one change to the next.

    One row per change that is not a delete: change_id, valid_from (its commit
    time), valid_to (that of the row's next change, NULL for the current one)
    and the image.  Changes are ordered by log position; expects each once.
    """
    following = Window.partitionBy("rec_id").orderBy("change_id")
    return ch.withColumn("valid_to", F.lead("change_ts").over(following)).filter("op <> 'delete'").select(
        "change_id", F.col("change_ts").alias("valid_from"), "valid_to", *EVENT_COLUMNS
    )


def state_as_of(questions: DataFrame, ch: DataFrame) -> DataFrame:
    """What each event's record said at the time asked about.

    ``questions`` has rec_id and asked_at; repeated ones get one row.  The answer
    is the change with the highest log position among those committed by then:
    state is 'present' with its image, 'deleted', or 'absent' if there is none.

    Questions and changes of a record are put in order together, day by day.
    The highest position of the days before comes in as the first row of each
    day, so a record with very many questions or changes is spread over its days.
    """
    asked = questions.select("rec_id", "asked_at").distinct()
    position = F.lit(None).cast("bigint")
    marks = (
        ch.select("rec_id", F.col("change_ts").alias("at"), "change_id", F.lit(False).alias("asked"))
        .unionByName(asked.select("rec_id", F.col("asked_at").alias("at"), position.alias("change_id"), F.lit(True).alias("asked")))
        .withColumn("day", F.to_date("at"))
    )
    earlier = Window.partitionBy("rec_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.groupBy("rec_id", "day").agg(F.max("change_id").alias("last")).select(
        "rec_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.max("last").over(earlier).alias("change_id"),
        F.lit(False).alias("asked"), "day",
    )
    so_far = Window.partitionBy("rec_id", "day").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    answers = (
        marks.unionByName(carried.filter("change_id IS NOT NULL"))
        .withColumn("answer", F.max("change_id").over(so_far)).filter("asked")
        .select(F.col("rec_id").alias("asked_id"), F.col("at").alias("asked_at"), F.col("answer").alias("change_id"))
    )
    images = ch.dropDuplicates(["change_id"]).withColumnRenamed("change_id", "position")
    # Answers without a change would all meet in one task: a hash spreads them.
    key = F.coalesce("change_id", F.xxhash64("asked_id", "asked_at"))
    found = (key == F.col("position")) & F.col("change_id").isNotNull()
    state = F.when(F.col("change_id").isNull(), "absent").when(F.col("op") == "delete", "deleted").otherwise("present")
    payload = [F.when(F.col("state") == "present", F.col(c)).alias(c) for c in EVENT_COLUMNS if c != "rec_id"]
    return answers.join(images, found, "left").withColumn("state", state).select(
        "asked_at", "state", "change_id", F.col("asked_id").alias("rec_id"), *payload
    )


def adjustment_reversals(entries: DataFrame, ev: DataFrame) -> DataFrame:
    """Automatic adjustments that a team lead changed or removed next.

    ``entries`` is the log of writes to adjustments, each once, ordered by log
    position.  Writes that leave amount and type as they were do not count.
    """
    in_order = Window.partitionBy("rec_id").orderBy("change_id")
    amount = F.struct("Adjustment", "Adj_Type")
    real = entries.withColumn("repeats", F.lag(amount).over(in_order).eqNullSafe(amount)).filter("NOT repeats")
    following = F.lead(F.struct("change_ts", "changed_by", "Adjustment")).over(in_order)
    reversed_ = real.withColumn("next", following).filter(
        (F.upper("changed_by") == "AUTO-ADJUSTER") & (F.col("Adjustment") != 0)
        & F.upper("next.changed_by").startswith("TL-")
    )
    employees = ev.groupBy("rec_id").agg(F.min("emp_id").alias("emp_id"))
    new = F.col("next.Adjustment")
    return reversed_.join(employees, "rec_id", "left").select(
        "change_id", "rec_id", "emp_id", F.col("change_ts").alias("adjusted_at"), F.col("Adjustment").alias("auto_s"),
        F.col("next.change_ts").alias("reversed_at"), F.col("next.changed_by").alias("reversed_by"), new.alias("new_s"),
        F.when(F.coalesce(new, F.lit(0)) == 0, "removed").otherwise("changed").alias("kind"),
    )


# Totals kept current from landed changes ---------------------------------------

AMOUNTS = {"payroll_s": ("std_payroll_dur", "grav_payroll_dur"), "bill_s": ("std_bill_dur", "grav_bill_duration")}


def ledger_images(ch: DataFrame) -> DataFrame:
    """Per record and landing date, the image of its highest log position.

    rec_id, batch_date and ``image``: change_id, emp_id, work_date, payroll_s and
    bill_s.  A deleted record, or one without an employee or start, has none of
    the last four and so counts nowhere.
    """
    counts = (F.col("op") != "delete") & F.col("emp_id").isNotNull() & F.col("CreatedAt").isNotNull()
    values = {"emp_id": emp_key(), "work_date": F.to_date("CreatedAt")} | {
        name: F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0)) for name, (a, b) in AMOUNTS.items()
    }
    image = F.struct("change_id", *[F.when(counts, value).alias(name) for name, value in values.items()])
    return ch.groupBy("rec_id", F.to_date("ingested_at").alias("batch_date")).agg(F.max(image).alias("image"))


def ledger_corrections(known: DataFrame, landed: DataFrame) -> DataFrame:
    """What each batch takes from and adds to the totals of an employee-day.

    ``known`` has the images before the first batch (rec_id, image), ``landed``
    those of the batches (see ``ledger_images``).  When a record's image changes,
    the old one is taken back and the new one added, wherever each belongs.
    """
    in_order = Window.partitionBy("rec_id").orderBy("batch_date")  # known images, without a date, come first
    images = (
        known.withColumn("batch_date", F.lit(None).cast("date")).unionByName(landed)
        .withColumn("new", F.max("image").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("old", F.lag("new").over(in_order))
        .filter("batch_date IS NOT NULL AND (old IS NULL OR old.change_id < new.change_id)")
    )
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("image")),
                              F.struct(F.lit(1).alias("sign"), F.col("new").alias("image"))))
    return (
        images.select("batch_date", sides.alias("side")).select("batch_date", "side.sign", "side.image.*")
        .filter("emp_id IS NOT NULL").groupBy("batch_date", "emp_id", "work_date")
        .agg(*[F.sum(F.col("sign") * F.col(name)).alias(name) for name in AMOUNTS])
    )


def ledger_changes(known: DataFrame, corrections: DataFrame) -> DataFrame:
    """The totals after each batch that changed them, and by how much.

    ``known`` has the totals before the first batch: emp_id, work_date, payroll_s, bill_s.
    """
    so_far = Window.partitionBy("emp_id", "work_date").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    rows = known.withColumn("batch_date", F.lit(None).cast("date")).unionByName(corrections)
    totals = rows.select(
        "batch_date", "emp_id", "work_date",
        *[column for name in AMOUNTS for column in (
            F.sum(name).over(so_far).alias(name), F.col(name).alias(name.replace("_s", "_change_s"))
        )],
    )
    return totals.filter("batch_date IS NOT NULL AND (payroll_change_s <> 0 OR bill_change_s <> 0)")
