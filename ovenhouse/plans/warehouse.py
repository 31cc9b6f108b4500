"""The scheduled load: raw to bronze to silver to gold, then the quality gate.

Every step reads its own target's state (batch stamps in bronze, the
high-water mark of silver and of the fact) and writes one atomic load to the
table store, so a rerun adds nothing and a restart after a stop at any point
finishes with the tables of one uninterrupted load.  A run catches up every
pending landing batch in one pass per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenhouse.operators.checkpoints import reliable_checkpoint
from ovenhouse.operators.incremental import high_water_mark, mark_literal, scan_incremental
from ovenhouse.operators.relational import merge_insert
from ovenhouse.plans import audits, dimensions, facts, layers, quality
from ovenhouse.schemas import LANDED, LAYER_NAME, PARTITION_COLUMNS, PARTITIONED
from ovenhouse.sources.store import TableStore

GOLD_TABLES = ["dm_date", "dm_pizza", "dm_ingredient", "bd_bridge_ingredients_pizzas", "ft_orders", "ft_inventory"]
REPLACED = {"dm_date", "ft_orphan_lines"}
#: Tables in which a later row of a key takes the place of the earlier one.
KEYED = {"dm_pizza": ["CD_PIZZA"], "dm_ingredient": ["CD_INGREDIENT"], "gold_load_log": ["TT_INGESTION", "table_name"]}
#: Columns that only the loader needs: the landing batch that brought a row in.
LOADED_AT = {"dm_pizza": "OPENED_AT", "dm_ingredient": "FIRST_LISTED", "bd_bridge_ingredients_pizzas": "LINKED_AT", "ft_orders": facts.LOAD}
CHECK_BOUNDS = {"price_range": (0, 100), "quantity_range": (0, 10)}


def bronze_table(source: str) -> str:
    return f"bronze_{LAYER_NAME[source]}"


def silver_table(source: str) -> str:
    return f"silver_{LAYER_NAME[source]}"


def _parallel(*steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def prune_months(df: DataFrame, after_micros: int) -> DataFrame:
    """Add the partition predicate implied by ``TT_INGESTION > after``.

    The partition columns follow the ingestion stamp, so a stamp filter alone
    does not prune partitions; this makes the scan skip earlier months.
    """
    at = dt.datetime.fromtimestamp(after_micros / 1_000_000, tz=dt.timezone.utc)
    return df.where((F.col("NR_YEAR") > at.year) | ((F.col("NR_YEAR") == at.year) & (F.col("NR_MONTH") >= at.month)))


class WarehouseLoader:
    """Loads landed batches into a :class:`TableStore`.

    ``after_write`` is called with the table name after every committed write;
    schedulers use it for progress reporting and restart drills.
    """

    def __init__(self, spark: SparkSession, store: TableStore,
                 after_write: Callable[[str], None] | None = None,
                 calendar: tuple[str, str] = ("2015-01-01", "2020-12-31")):
        self.spark = spark
        self.store = store
        self.after_write = after_write
        self.calendar = calendar

    # -- storage helpers --------------------------------------------------------
    def read(self, table: str) -> DataFrame | None:
        df = self._with_loads(table)
        return df if df is None or table not in LOADED_AT else df.drop(LOADED_AT[table])

    def _with_loads(self, table: str) -> DataFrame | None:
        """A table with the column that names the landing batch of each row."""
        return self.store.read(table, latest_only=table in REPLACED, keys=KEYED.get(table, ()))

    def exists(self, table: str) -> bool:
        return self.store.exists(table)

    def _committed(self, table: str) -> None:
        if self.after_write:
            self.after_write(table)

    def _append(self, table: str, df: DataFrame, partition_by=None) -> None:
        self.store.append(table, df, partition_by)
        self._committed(table)

    def _replace_if_changed(self, table: str, df: DataFrame) -> None:
        current = self.read(table)
        if current is not None:
            same = current.exceptAll(df).isEmpty() and df.exceptAll(current).isEmpty()
            if same:
                return
        self.store.replace(table, df)
        self._committed(table)

    def _batches(self, table: str) -> set[int]:
        """The landing batches in a table, by their stamps in UTC epoch microseconds; there is about one a day."""
        measured = self.store.measure(table, "batches", batches=F.collect_set(F.unix_micros("TT_INGESTION")))
        return {stamp for load in measured for stamp in load["batches"]}

    def _mark(self, table: str) -> int | None:
        """The table's high-water mark in UTC epoch microseconds (None when missing or empty)."""
        return max(self._batches(table), default=None)

    # -- raw to silver ------------------------------------------------------------
    def validate(self, raw: dict[str, DataFrame], sources: Iterable[str] = tuple(LANDED)) -> DataFrame:
        """Check the landed schemas of ``sources``; raise before any write when a column drifted."""
        report = audits.validate_raw_schema(self.spark, {t: df.schema for t, df in raw.items()}, sources)
        drift = audits.schema_drift(report)
        if drift:
            raise ValueError("landed schema drift: " + "; ".join(drift))
        return report

    def load_bronze(self, source: str, raw: DataFrame) -> None:
        new = layers.unseen_batches(raw, self._batches(bronze_table(source)))
        if self.exists(bronze_table(source)) and new.isEmpty():
            return
        # Quarantine comes first: once bronze holds a batch, a restarted load skips it.
        if source in layers.QUARANTINE:
            quarantine = f"quarantine_{LAYER_NAME[source]}"
            defects = layers.QUARANTINE[source](new)
            stored = self.read(quarantine)
            if stored is not None:
                defects = defects.join(stored.select("landed_at").distinct(), "landed_at", "left_anti").select(*stored.columns)
            self._append(quarantine, defects)
        part = PARTITION_COLUMNS if source in PARTITIONED else None
        self._append(bronze_table(source), layers.to_bronze(new, source), part)

    def load_micro_batch(self, source: str, rows: DataFrame, epoch: int) -> None:
        """Write a stream's micro-batch to quarantine, bronze and silver.

        One landing batch may be spread over several micro-batches, so the epoch
        decides what is new, not the batch stamp; a repeated micro-batch replaces itself.
        """
        part = PARTITION_COLUMNS if source in PARTITIONED else None
        bronze = layers.to_bronze(rows, source)
        written = [(bronze_table(source), bronze, part), (silver_table(source), layers.SILVER[source](bronze), part)]
        if source in layers.QUARANTINE:
            written.insert(0, (f"quarantine_{LAYER_NAME[source]}", layers.QUARANTINE[source](rows), None))
        for table, df, by in written:
            self.store.write_micro_batch(table, df, epoch, by)
            self._committed(table)

    def load_silver(self, source: str, strict: bool = False) -> None:
        mark, landed = self._mark(silver_table(source)), self._mark(bronze_table(source))
        if mark is not None and landed is not None and landed <= mark:
            return
        bronze = scan_incremental(self.read(bronze_table(source)), "TT_INGESTION", mark)
        if mark is not None and source in PARTITIONED:
            bronze = prune_months(bronze, mark)
        if source == "order_details":
            silver = layers.silver_order_details(bronze, strict=strict)
        else:
            silver = layers.SILVER[source](bronze)
        part = PARTITION_COLUMNS if source in PARTITIONED else None
        self._append(silver_table(source), silver, part)
        self._mark(silver_table(source))  # measured now, so that a run without new batches reads nothing

    def raw_to_silver(self, raw: dict[str, DataFrame]) -> None:
        """Bronze then silver for each source; the four sources load as concurrent Spark jobs."""

        def one(source: str) -> None:
            self.load_bronze(source, raw[source])
            self.load_silver(source)

        _parallel(*[lambda s=s: one(s) for s in LANDED])

    def silver(self) -> dict[str, DataFrame]:
        return {s: self.read(silver_table(s)) for s in LANDED}

    # -- gold ---------------------------------------------------------------------
    def load_gold(self) -> None:
        """Dimensions, bridge and facts from the silver loads that gold has not taken up yet.

        Without such loads nothing is read.  Otherwise their landing batches name the
        products and recipes to look at; all others keep their stored rows.
        """
        done = self.store.read_state("gold")
        inputs = {silver_table(t): max(self.store.committed_loads(silver_table(t)), default=0) for t in LANDED}
        if done == inputs:
            return
        s = self.silver()
        fresh = [self.store.read(t, after=done.get(t, 0)) for t in inputs]
        batches = reliable_checkpoint(facts.load_stamps(*(df for df in fresh if df is not None)))

        def landed(df: DataFrame, at: str = "TT_INGESTION") -> DataFrame:
            """The rows of these batches; there is one batch a day, so their list is broadcast."""
            return df.join(F.broadcast(batches.select(F.col(facts.LOAD).alias(at))), at, "left_semi")

        touched = reliable_checkpoint(dimensions.touched_products(s["pizzas"], landed(s["pizzas"]), landed(s["pizza_types"])))
        pizzas = s["pizzas"].join(touched, "CD_PIZZA", "left_semi")
        recipes = s["pizza_types"].join(pizzas.select("CD_PIZZA_TYPE"), "CD_PIZZA_TYPE", "left_semi")
        history = reliable_checkpoint(dimensions.version_history(pizzas, recipes))
        listed = reliable_checkpoint(dimensions.recipe_ingredients(landed(s["pizza_types"])))

        def calendar() -> None:
            if self.read("dm_date") is None:
                self.store.replace("dm_date", dimensions.dim_date(self.spark, *self.calendar))
                self._committed("dm_date")

        _parallel(
            calendar,
            lambda: self._append_changes("dm_pizza", dimensions.changed_versions(self._with_loads("dm_pizza"), history)),
            lambda: self._append_changes("dm_ingredient", dimensions.changed_ingredients(self._with_loads("dm_ingredient"), listed)),
        )
        versions, ingredient_dim = self._with_loads("dm_pizza"), self._with_loads("dm_ingredient")
        key = ["CD_INGREDIENT", "CD_DURABLE_PIZZA"]
        used = dimensions.bridge_pairs(pizzas, recipes, dimensions.recipe_ingredients(recipes))
        pairs = reliable_checkpoint(dimensions.bridge_ingredients(used, ingredient_dim, versions).select(*key, "LINKED_AT"))
        bridge = self.read("bd_bridge_ingredients_pizzas")
        new_pairs = reliable_checkpoint(pairs if bridge is None else merge_insert(bridge, pairs, key).select(*pairs.columns))

        def fact() -> DataFrame | None:
            """Load the fact; returns the orphan lines if this was its first load, which looks at every line."""
            mark, existing = self._mark("ft_orders"), self.read("ft_orders")
            lines = s["order_details"]
            if mark is not None:
                lines = prune_months(lines, mark - (facts.LOOKBACK_DAYS + 1) * 86_400_000_000)
            new_rows, left = facts.incremental_fact_rows(
                lines, s["pizza_orders"], s["pizzas"], versions, facts.load_stamps(*s.values()),
                existing=existing, mark=mark,
            )
            self._append("ft_orders", new_rows)
            return left if existing is None else None

        _, orphans = _parallel(lambda: self._append_changes("bd_bridge_ingredients_pizzas", new_pairs), fact)
        first = high_water_mark(batches.select(F.min(facts.LOAD).alias(facts.LOAD)), facts.LOAD)
        loaded = self._with_loads("ft_orders").where(F.col(facts.LOAD) >= mark_literal(first or 0))
        self._append_changes("gold_load_log", audits.gold_load_log(batches, history, listed, ingredient_dim, pairs, loaded))
        # A day can only gain ingredients through new lines or new bridge pairs.
        days = [r[0] for r in loaded.select("DK_CREATE_ORDER").distinct().collect()] if new_pairs.isEmpty() else None
        if orphans is None:
            orphans = facts.orphan_lines(s["order_details"], self.read("ft_orders"), s["pizza_orders"], s["pizzas"])
        _parallel(lambda: self._replace_if_changed("ft_orphan_lines", orphans), lambda: self.snapshot_inventory(days))
        self.store.write_state("gold", inputs)

    def _append_changes(self, table: str, rows: DataFrame) -> None:
        """Append new and changed rows, if there are any; a table that does not exist yet is made in any case."""
        rows = reliable_checkpoint(rows)
        if not self.exists(table) or not rows.isEmpty():
            self._append(table, rows)

    def rebuild_products(self) -> DataFrame:
        """Replace the product dimension by one built from all silver history, with fresh keys.

        Tables that hold the old keys must be reloaded afterwards (``reload_fact``).
        """
        s = self.silver()
        versions = dimensions.product_versions(s["pizzas"], s["pizza_types"], by_batch=False)
        self.store.replace("dm_pizza", versions.select(*dimensions.DIM_PRODUCT_COLUMNS, "OPENED_AT"))
        self._committed("dm_pizza")
        return self.read("dm_pizza")

    def reload_fact(self) -> DataFrame:
        """Replace the sales fact by one load of all silver history; corrections re-sent later win."""
        s = self.silver()
        rows = facts.full_reload_fact_rows(s["order_details"], s["pizza_orders"], s["pizzas"], self.read("dm_pizza"))
        self.store.replace("ft_orders", rows.withColumn(facts.LOAD, F.col("TT_INGESTION")))
        self._committed("ft_orders")
        return self.read("ft_orders")

    def snapshot_daily_runs(self) -> DataFrame:
        """Store what one snapshot run after each load would have stored; returns the stored rows.

        Every run counts the day before its landing batch.  Pairs of day and ingredient
        that are stored already stay as they are.
        """
        table = "ft_inventory_daily_runs"
        runs = facts.daily_run_use(
            self._with_loads("ft_orders"), self.read("dm_pizza"), self._with_loads("bd_bridge_ingredients_pizzas"),
            self.read("gold_load_log").select(F.col("TT_INGESTION").alias(facts.LOAD)).distinct(),
        ).drop(facts.LOAD)
        stored = self.read(table)
        self._append_changes(table, runs if stored is None else merge_insert(stored, runs, ["DK_INVENTORY_SNAPSHOT", "CD_INGREDIENT"]))
        return self.read(table)

    def compact(self) -> DataFrame:
        """Merge the small files of every stored table; rows and data files of each, before and after."""
        rows = []
        tables = [(layer, LAYER_NAME[t], f"{layer}_{LAYER_NAME[t]}", PARTITION_COLUMNS if t in PARTITIONED else ()) for layer in ("bronze", "silver") for t in LANDED]
        for layer, name, table, by in [*tables, *(("gold", t, t, ()) for t in GOLD_TABLES)]:
            latest = table in REPLACED
            before = self.store.data_files(table, latest)
            if self.store.compact(table, by, latest, KEYED.get(table, ())):
                self._committed(table)
            stored = self.read(table)
            rows.append((layer, name, 0 if stored is None else stored.count(), before, self.store.data_files(table, latest)))
        return self.spark.createDataFrame(rows, "layer string, table_name string, rows long, files_before long, files_after long")

    def snapshot_inventory(self, days: list[int] | None) -> DataFrame:
        """Insert the (day, ingredient) counts not yet stored; ``days`` as yyyymmdd keys, None for all."""
        fact = self.read("ft_orders")
        dim = self.read("dm_pizza")
        if fact is None or dim is None:
            return self.spark.createDataFrame([], "DK_INVENTORY_SNAPSHOT int, CD_INGREDIENT bigint, NR_QUANTITY bigint")
        if days is not None:
            fact = fact.where(F.col("DK_CREATE_ORDER").isin(days))
        use = facts.ingredient_use(fact, dim, self.read("bd_bridge_ingredients_pizzas"), self.read("dm_ingredient"))
        use = use.select("DK_INVENTORY_SNAPSHOT", "CD_INGREDIENT", "NR_QUANTITY")
        stored = self.read("ft_inventory")
        if stored is not None:
            use = merge_insert(stored, use, ["DK_INVENTORY_SNAPSHOT", "CD_INGREDIENT"])
        self._append("ft_inventory", use)
        return use

    def recover_missed_lines(self) -> DataFrame:
        """Insert the lines that every lookback window missed into the stored fact; returns them.

        They get the values of a full reload.  Lines already in the fact stay as they
        are, so a run after a stop between the two writes only clears the orphans.
        """
        s, fact, orphans = self.silver(), self.read("ft_orders"), self.read("ft_orphan_lines")
        missed = orphans.where(F.col("reason") == "missed_lookback").select(facts.LINE)
        lines = s["order_details"].join(missed, facts.LINE, "left_semi")
        found = facts.full_reload_fact_rows(lines, s["pizza_orders"], s["pizzas"], self.read("dm_pizza"))
        found = reliable_checkpoint(merge_insert(fact, found, [facts.LINE]).select(*facts.FACT_COLUMNS))
        if not found.isEmpty():  # no landing batch brought them in
            self._append("ft_orders", found.withColumn(facts.LOAD, F.lit(None).cast("timestamp")))
        if not missed.isEmpty():
            self.store.replace("ft_orphan_lines", orphans.where(F.col("reason") != "missed_lookback"))
            self._committed("ft_orphan_lines")
        return found

    # -- checks ---------------------------------------------------------------------
    def quality_report(self) -> DataFrame:
        """Every check's counts; those of silver are added up from counts kept for each load."""

        def counts(name: str) -> DataFrame:
            lo, hi = CHECK_BOUNDS[name]
            loads = self.store.measure(silver_table(quality.RANGE_CHECKS[name][0]), f"{name}-{lo}-{hi}", **quality.range_counts(name, lo, hi))
            row = (name, *(sum(load[c] for load in loads) for c in ("violations", "null_values")))
            return self.spark.createDataFrame([row], "check_name string, violations long, null_values long")

        return quality.gate_report(*map(counts, CHECK_BOUNDS), quality.check_single_current(self.read("dm_pizza")))

    def quality_gate(self) -> list:
        """Run every check, store the report, then raise when any check failed."""
        report = self.quality_report()
        self._append("quality_report", report.withColumn("checked_at", F.current_timestamp()))
        rows = [r.asDict() for r in report.collect()]
        quality.enforce_gate(rows, CHECK_BOUNDS)
        return rows

    # -- whole job ------------------------------------------------------------------
    def gold_counts(self) -> DataFrame:
        rows = []
        for t in GOLD_TABLES:
            df = self.read(t)
            rows.append((t, 0 if df is None else df.count()))
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")

    def load_warehouse(self, raw: dict[str, DataFrame], gate: bool = True) -> DataFrame:
        """Validate, load raw to silver and gold, then run the gate (which may raise)."""
        self.validate(raw)
        self.raw_to_silver(raw)
        self.load_gold()
        counts = self.gold_counts()
        if gate:
            self.quality_gate()
        return counts
