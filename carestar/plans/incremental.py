"""Daily loads that keep the warehouse equal to a full rebuild.

A day brings new rows of every extract: new encounters and later or late versions of known ones,
claims, diagnosis links and procedure lines (also before their encounter arrives), and new or
changed patients and providers. The load

1. merges patients and providers into their dimensions, where members keep their keys;
2. collects the *touched* encounters: those with new rows, and those whose patient or provider
   became known or moved to another specialty;
3. stages them from all rows that ever arrived for them, so a late, older version never wins;
4. works out the timeline of every patient involved, former ones included, since one visit shifts
   the sequence numbers, gaps and readmission flags of later visits;
5. writes the months that gained, lost or changed rows, and their summary rows;
6. switches all tables to the new version at once (see :mod:`carestar.sources.versions`).

A load that stops before the last step has changed nothing, and is simply run again. Rows of erased
patients are turned away before the first step (see :mod:`carestar.plans.erasure`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carestar.functions.expressions import month_key, utc_date
from carestar.operators import dimensions as dm
from carestar.operators import staging as st
from carestar.operators.bridges import build_diagnosis_bridge, build_procedure_bridge
from carestar.operators.facts import FACT_COLUMNS, STORED_FACT_COLUMNS, build_fact
from carestar.operators.quality import WAREHOUSE_TABLES
from carestar.operators.scd import scd1_merge, stamp_audit
from carestar.operators.timeline import TIMELINE_COLUMNS, patient_timeline
from carestar.plans import warehouse as whs
from carestar.plans.aggregates import monthly_summary
from carestar.plans.erasure import turn_away
from carestar.session import measured_joins, shared_dir
from carestar.sources.schemas import SOURCE_SCHEMAS
from carestar.sources.versions import WAITING, NextVersion, Version

#: Tables of rows that belong to an encounter. They are kept as they arrived, by the encounter's month.
CHILDREN = ("billing", "encounter_diagnoses", "encounter_procedures")
EXTRACTS = ("encounters", *CHILDREN, "patients", "providers")
#: So many rows of a load are sent to every executor, which then joins them to the stored tables on the spot.
FEW_ROWS = 100_000
FIRST_BATCH_DAY = dt.date(2019, 1, 1)


def arrival_day(table: str):
    """The day on which a row of an extract arrives; NULL for procedure lines that were there from the start."""
    if table == "encounters":
        return F.date_add(F.lit(FIRST_BATCH_DAY), F.col("batch_id") - 1)
    if table in ("patients", "providers"):
        return utc_date("updated_at")
    return F.to_date({"billing": "submitted_at", "encounter_diagnoses": "recorded_at", "encounter_procedures": "procedure_date"}[table])


def arrivals(src: dict[str, DataFrame], first: dt.date | None, before: dt.date) -> dict[str, DataFrame]:
    """Rows of the growing extracts that arrive from ``first`` on and before ``before``; ``first`` None: from the start."""
    def rows(name: str) -> DataFrame:
        day = arrival_day(name)
        return src[name].where((day < F.lit(before)) | day.isNull() if first is None else (day >= F.lit(first)) & (day < F.lit(before)))
    return {name: rows(name) for name in EXTRACTS}


def _plus(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.select(*new.columns).unionByName(new)


def _sent_if_few(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, marked to be sent to every executor if they are few, so that no stored table is shuffled to meet them."""
    return F.broadcast(rows) if count <= FEW_ROWS else rows


def _gathered(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` worked out once (see :func:`_sent_if_few`), and their number."""
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    count = rows.count()
    return _sent_if_few(rows, count), count


def _without(old: DataFrame | None, gone: DataFrame, key: str) -> DataFrame | None:
    return None if old is None else old.join(gone.select(key), key, "left_anti")


def _catalog_dimensions(spark: SparkSession, src: dict[str, DataFrame], new: NextVersion) -> None:
    """Write the dimensions that come from fixed catalogs."""
    built = whs.catalog_dimensions(spark, src)
    whs.run_concurrently({name: lambda name=name, build=build: new.write(name, build()) for name, build in built.items()})


def _merge_members(now: Version, new: NextVersion, name: str, rows: DataFrame, as_of: str) -> DataFrame | None:
    """Merge arrived ``patients`` or ``providers`` into their dimension.

    Returns the ids (``member``) whose facts change: new members, and providers of another specialty.
    """
    held, one = now.read(f"staged_{name}"), name[:-1]
    stage = st.stage_patients if name == "patients" else st.stage_providers
    ids = rows.select(f"{one}_id").distinct()
    if held is not None:
        ids, count = _gathered(ids)
        if not count:
            return None
    changed = stage(_plus(None if held is None else held.join(ids, f"{one}_id", "left_semi"), rows))
    new.write(f"staged_{name}", _plus(_without(held, ids, f"{one}_id"), changed))
    if held is None:
        staged = new.read(f"staged_{name}")
        new.write(f"dim_{one}", dm.build_dim_patient(staged, as_of) if name == "patients" else
                  dm.build_dim_provider(staged, new.read("dim_specialty"), new.read("dim_department")))
        return None
    old = now.read(f"dim_{one}")
    updates = new.read(f"staged_{name}").join(ids, f"{one}_id", "left_semi")
    updates = dm.patient_attributes(updates, as_of) if name == "patients" else dm.provider_attributes(
        updates, new.read("dim_specialty"), new.read("dim_department"))
    new.write(f"dim_{one}", scd1_merge(old, updates.select(*[c for c in old.columns if c != f"{one}_key"]), f"{one}_id", f"{one}_key"))
    same = [f"{one}_id"] + (["specialty_id"] if name == "providers" else [])
    merged, before = (dim.join(ids, f"{one}_id", "left_semi") for dim in (new.read(f"dim_{one}"), old))
    return _gathered(merged.join(before, same, "left_anti").select(F.col(f"{one}_id").alias("member")))[0]


def _touched_ids(now: Version, arrived: dict[str, DataFrame], new_patients: DataFrame | None, moved: DataFrame | None) -> DataFrame:
    """Encounters whose fact or bridge rows may change, apart from their timeline, and the ``kinds`` of rows that cause it."""
    ids = [arrived[name].select("encounter_id", F.lit(name).alias("kind")) for name in ("encounters", *CHILDREN)]
    for members, table, column in ((new_patients, "visits", "patient_id"), (moved, "visits", "provider_id"),
                                   (moved, "encounter_procedures", "performing_provider_id")):
        if members is not None:
            found = now.read(table).join(members, F.col(column) == F.col("member"), "left_semi")
            ids.append(found.select("encounter_id", F.lit("members").alias("kind")))
    return reduce(DataFrame.union, ids).groupBy("encounter_id").agg(F.array_join(F.array_sort(F.collect_set("kind")), " ").alias("kinds"))


def load_arrivals(src: dict[str, DataFrame], now: Version, arrived: dict[str, DataFrame], names: list[str],
                  load_time=None, as_of: str = whs.DEFAULT_AS_OF) -> Version:
    """Bring the rows that ``arrived`` (some extracts, by name) into the warehouse; returns its new version.

    ``src`` holds the catalogs. ``names`` identify the load, such as its day; if all of them are
    recorded already, nothing happens. Loading into version 0 builds the warehouse. Ages in the
    patient dimension are those at ``as_of``.
    """
    if set(names) <= set(now.state["loads"]):
        return now
    with measured_joins(now.spark):
        return _load(src, now, arrived, names, load_time, as_of)


def _load(src: dict[str, DataFrame], now: Version, arrived: dict[str, DataFrame], names: list[str], load_time, as_of: str) -> Version:
    spark = now.spark
    arrived = {name: arrived.get(name, spark.createDataFrame([], SOURCE_SCHEMAS[name])) for name in EXTRACTS}
    now, arrived = turn_away(now, arrived)
    new = now.next()
    if not now.state["number"]:
        _catalog_dimensions(spark, src, new)
    members = whs.run_concurrently({name: lambda name=name: _merge_members(now, new, name, arrived[name], as_of)
                                    for name in ("patients", "providers")})

    # The touched encounters: their current version, and where the last load had them. Stored once, used by all later steps.
    columns = SOURCE_SCHEMAS["encounters"].names
    held = now.read("visits")
    if held is None:
        # The first load: every encounter is new, so there is nothing to look up.
        touched = st.stage_encounters(arrived["encounters"]).select(
            "*", F.lit("encounters").alias("kinds"), F.lit(None).cast("int").alias("old_month"), F.lit(None).cast("long").alias("old_patient"))
    else:
        ids, _ = _gathered(_touched_ids(now, arrived, members["patients"], members["providers"]))
        stored = held.join(ids, "encounter_id", "left_semi")
        before = stored.select("encounter_id", F.col("month_key").alias("old_month"), F.col("patient_id").alias("old_patient"))
        touched = ids.join(st.stage_encounters(_plus(stored.select(*columns), arrived["encounters"])), "encounter_id", "left").join(
            before, "encounter_id", "left")
    touched = (touched.withColumn("month_key", F.coalesce(month_key("encounter_date"), F.lit(WAITING)))
               .withColumn("old_month", F.coalesce("old_month", F.lit(WAITING))))
    seen = Observation()
    new.write("touched", touched.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set("month_key").alias("new"), F.collect_set("old_month").alias("old"), F.collect_set("kinds").alias(
            "kinds"), F.min("encounter_date").alias("first"), F.greatest(F.max("encounter_date"), F.max("discharge_date")).alias("last")))
    found = seen.get
    months = {WAITING, *(found.get("new") or []), *(found.get("old") or [])}
    kinds = {kind for cause in found.get("kinds") or [] for kind in cause.split()}
    touched = new.read("touched")
    visits = touched.where("month_key <> 0")
    _extend_calendar(spark, src, new, found.get("first"), found.get("last"))

    count = found.get("rows") or 0
    place = _sent_if_few(touched.select("encounter_id", F.col("month_key").alias("_month")), count)
    children = {name: _plus(now.read(name, months), arrived[name].withColumn("month_key", F.lit(WAITING))) for name in CHILDREN}
    own = arrived if held is None else {name: df.join(place, "encounter_id", "left_semi").drop("month_key") for name, df in children.items()}
    dx = st.stage_encounter_diagnoses(own["encounter_diagnoses"], visits)
    px = st.stage_encounter_procedures(own["encounter_procedures"], visits)
    claims, _ = st.split_billing(own["billing"], visits)
    dims = {name: new.read(name) for name in whs.DIMENSIONS}

    def write_visits() -> None:
        kept = _without(now.read("visits", months), place, "encounter_id")
        new.write("visits", _plus(kept, visits.select(*columns, "month_key")), "month_key", months)

    def write_children(name: str) -> None:
        moved = children[name].join(place, "encounter_id", "left").withColumn("month_key", F.coalesce("_month", "month_key"))
        new.write(name, moved.drop("_month"), "month_key", months)

    def write_bridge(name: str, fresh: DataFrame) -> None:
        keys = place.select(F.col("encounter_id").alias("encounter_key"), F.col("_month").alias("month_key"))
        kept = _without(now.read(name, months), keys, "encounter_key")
        new.write(name, _plus(kept, fresh.join(keys, "encounter_key")), "month_key", months)

    def write_facts() -> set[int]:
        """Facts of touched encounters, and of other visits whose timeline shifts; returns the months rewritten."""
        batch, time = new.state["number"] + 1, load_time or F.current_timestamp()
        facts = now.read("fact_encounters")
        if facts is not None and not kinds & {"encounters", "members"}:
            # Only claims, links or lines came: no visit moves in time.
            fresh = build_fact(visits, new.read("staged_patients"), dx, px, claims, dims, facts.select(*TIMELINE_COLUMNS).join(
                place, "encounter_id", "left_semi")).select(*STORED_FACT_COLUMNS)
            return replace_facts(facts.join(place, "encounter_id", "left_semi"), fresh, batch, time, count)
        current = visits
        if held is not None:
            patients = _sent_if_few(touched.select("patient_id").union(touched.select("old_patient")).distinct(), count)
            current = _plus(_without(held, place, "encounter_id"), visits.select(*columns, "month_key")).join(patients, "patient_id", "left_semi")
        new.write("timeline", patient_timeline(current, new.read("staged_patients")))
        timeline = new.read("timeline")
        fresh = build_fact(visits, new.read("staged_patients"), dx, px, claims, dims, timeline).select(*STORED_FACT_COLUMNS)
        if facts is None:
            return new.write("fact_encounters", stamp_audit(None, fresh, "encounter_id", FACT_COLUMNS, batch, time), "month_key")
        visits_moved = timeline.count()
        timeline = _sent_if_few(timeline, visits_moved)
        old = facts.join(timeline, "encounter_id", "left_semi")
        if visits_moved <= FEW_ROWS:
            old = old.checkpoint()
        shifted = timeline.join(place, "encounter_id", "left_anti").alias("t").join(old.alias("f"), "encounter_id").where(
            reduce(lambda a, b: a | b, [~F.col(f"t.{c}").eqNullSafe(F.col(f"f.{c}")) for c in TIMELINE_COLUMNS[1:]]))
        fresh = fresh.unionByName(shifted.select(*[F.col(f"t.{c}" if c in TIMELINE_COLUMNS[1:] else "encounter_id" if c == "encounter_id" else f"f.{c}")
                                                   for c in STORED_FACT_COLUMNS]))
        return replace_facts(old, fresh, batch, time, visits_moved)

    def replace_facts(old: DataFrame, fresh: DataFrame, batch: int, time, most: int) -> set[int]:
        """Put ``fresh`` facts, at ``most`` so many, in the place of ``old`` ones."""
        changed_months = new.write("changed_facts", stamp_audit(old, fresh, "encounter_id", FACT_COLUMNS, batch, time), "month_key")
        changed, written = _sent_if_few(new.read("changed_facts"), most), (months | changed_months) - {WAITING}
        new.write("fact_encounters", _plus(_without(now.read("fact_encounters", written), changed, "encounter_id"), changed), "month_key", written)
        return written

    tasks = {"facts": write_facts}
    visits_change = now.read("visits") is None or kinds & {"encounters", "members"}
    if visits_change:
        tasks["visits"] = write_visits
    tasks |= {name: lambda name=name: write_children(name) for name in CHILDREN if visits_change or name in kinds}
    if visits_change or "encounter_diagnoses" in kinds:
        tasks["diagnoses"] = lambda: write_bridge("bridge_encounter_diagnoses", build_diagnosis_bridge(dx, None, dims["dim_diagnosis"]))
    if visits_change or "encounter_procedures" in kinds:
        tasks["procedures"] = lambda: write_bridge("bridge_encounter_procedures", build_procedure_bridge(
            px, None, dims["dim_procedure"], dims["dim_provider"]))
    done = whs.run_concurrently(tasks)
    new.write("fact_encounters_monthly_summary", monthly_summary(new.read("fact_encounters", done["facts"])), "date_key",
              {month * 100 + 1 for month in done["facts"]})
    for name in ("touched", "timeline", "changed_facts"):
        new.state["tables"].pop(name, None)
    return new.commit(names)


def _extend_calendar(spark: SparkSession, src: dict[str, DataFrame], new: NextVersion, first, last) -> None:
    """Write the date dimension anew if admissions or discharges lie outside it."""
    held = new.state["settings"].get("calendar")
    wanted = dm.calendar_bounds(first, last, *(held or (dm.CALENDAR_START, dm.CALENDAR_END)))
    if held is None or tuple(held) != wanted:
        new.write("dim_date", dm.build_dim_date(spark, src["holiday_calendar"], *wanted))
        new.state["settings"]["calendar"] = list(wanted)


def load_days(src: dict[str, DataFrame], target: str, first_day: dt.date, days_at_once: int = 1) -> Version:
    """Build the warehouse from all rows that arrive before ``first_day``, then load each later day's arrivals in turn.

    Days that are recorded already are skipped, so a run that was stopped goes on where it ended.
    To catch up faster, up to ``days_at_once`` days with arrivals go into one load; each is recorded.
    """
    spark = src["encounters"].sparkSession
    now = Version.latest(spark, target)
    now = load_arrivals(src, now, arrivals(src, None, first_day), [f"before {first_day}"])
    found = reduce(DataFrame.union, [src[name].select(arrival_day(name).alias("day")) for name in EXTRACTS])
    days = [r["day"] for r in found.where(F.col("day") >= F.lit(first_day)).distinct().orderBy("day").collect()]
    days = [day for day in days if str(day) not in now.state["loads"]]
    for k in range(0, len(days), days_at_once):
        some = days[k:k + days_at_once]
        now = load_arrivals(src, now, arrivals(src, some[0], some[-1] + dt.timedelta(1)), [str(day) for day in some])
    return now


def archive_before(now: Version, month: int) -> Version:
    """Take the fact's months before ``month`` (``yyyyMM``) out of the reports. Loads still keep them right."""
    if now.state["settings"].get("active_from", 0) >= month:
        return now
    new = now.next()
    new.state["settings"]["active_from"] = month
    return new.commit([])


def open_tables(now: Version) -> dict[str, DataFrame]:
    """The warehouse tables for reports, and archived months of the fact as ``fact_encounters_archive``."""
    tables = {name: now.read(name) for name in WAREHOUSE_TABLES}
    first = now.state["settings"].get("active_from", 0)
    months = {int(part) for part in now.parts("fact_encounters")}
    return tables | {"fact_encounters": now.read("fact_encounters", {m for m in months if m >= first}),
                     "fact_encounters_archive": now.read("fact_encounters", {m for m in months if m < first})}
