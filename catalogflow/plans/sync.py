"""The daily catalog sync.

For every store in ``stores`` take its latest landed snapshot, flatten and
parse its products (setting aside those that cannot be transformed),
normalise them, keep the first row per id and per URL, then

* delete stored rows the snapshot no longer lists, only when the snapshot is
  complete, the run is not limited, the keep set is not empty and every
  reject has an id;
* insert batch rows not yet stored (compared with the surviving rows, so a
  product relisted under a new id whose old row is stale enters in the same
  run), embedding only those with an image URL;
* never update a stored row.

The run is split into a *stage* phase, which computes everything from the
inputs and the catalog as it is and writes the results under a run folder,
and a *commit* phase, which changes the catalog from the staged tables only.
Both phases are idempotent and leave markers, so a run stopped at any point
and started again with the same run folder ends exactly as one uninterrupted
run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batch as B
from ..operators import embed as E
from ..operators import products as P
from ..operators import sync as S
from ..sinks import catalog as C
from ..session import checkpoint_root, new_work_dir
from ..sources import feed
from ..tables import CATALOG_NAMES, CATALOG_SCHEMA

DEFAULT_RUN_TS = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@dataclass
class SyncOptions:
    run_ts: dt.datetime = DEFAULT_RUN_TS
    dim: int = 768
    embeddings_on: bool = True
    limit: int = 0
    encoder: object = None

    def check(self) -> None:
        if self.limit is None:
            self.limit = 0
        if self.limit < 0:
            raise ValueError(f"limit must be 0 (no limit) or positive, got {self.limit}")

    def the_encoder(self):
        return self.encoder or E.StandInEncoder(self.dim)


@dataclass
class SyncInputs:
    feed_pages: DataFrame
    stores: DataFrame
    rates: DataFrame
    taxonomy: DataFrame
    images: DataFrame | None = None


@dataclass
class Batch:
    """Today's batch and what led to it."""
    runs: DataFrame
    completeness: DataFrame
    products_read: DataFrame
    rejects: DataFrame
    normalized: DataFrame
    batch: DataFrame


@dataclass
class Plan:
    keep: DataFrame
    permits: DataFrame
    stale: DataFrame
    surviving: DataFrame
    new: DataFrame
    extra: dict = field(default_factory=dict)


def checkpointed(name: str, df: DataFrame) -> DataFrame:
    """Materialise a step in the shared checkpoint folder, cutting its lineage
    so later branches reuse it instead of recomputing the feed parse."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_products(flat: DataFrame) -> DataFrame:
    """Flattened products with their reject reason and parsed columns."""
    c = P.classify_products(flat)
    return c.select(*P.ROW_KEY, "product", "reason", "raw_id", *P.parsed_columns(F.col("product")))


def read_snapshots(inputs: SyncInputs, runs: DataFrame | None = None, limit: int = 0,
                   stage=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(runs, completeness, products read) of the given snapshots (default:
    each store's latest): every flattened product with its reject reason and
    parsed columns, before normalisation."""
    if stage is None:
        stage = checkpointed
    if runs is None:
        runs = feed.latest_runs(inputs.feed_pages, inputs.stores)
    landed = feed.select_snapshots(inputs.feed_pages, runs)
    pages = stage("pages", feed.dedupe_pages(landed))
    completeness = feed.snapshot_completeness(pages)
    flat = feed.flatten_pages(feed.included_pages(pages, completeness))
    flat = B.limit_products(flat, limit)
    return runs, completeness, stage("products_read", read_products(flat))


def build_batch(inputs: SyncInputs, runs: DataFrame | None = None, limit: int = 0,
                stage=None) -> Batch:
    """From landed pages to today's batch for the given snapshots (default:
    each store's latest). ``stage(name, df)`` may materialise a step."""
    if stage is None:
        stage = checkpointed
    runs, completeness, read = read_snapshots(inputs, runs, limit, stage)
    rejects = read.where(F.col("reason").isNotNull()).select(
        *P.ROW_KEY, F.col("raw_id").alias("id"), "reason", F.col("product").alias("raw"))
    raw = read.where(F.col("reason").isNull()).drop("product", "reason", "raw_id")
    normalized = P.normalize_products(raw, inputs.stores, inputs.rates, inputs.taxonomy)
    batch = stage("batch", B.dedupe_first_wins(normalized))
    return Batch(runs, completeness, read, rejects, normalized, batch)


def plan_changes(b: Batch, catalog: DataFrame, limited: bool) -> Plan:
    keep = S.keep_set(b.batch, b.rejects)
    permits = S.delete_permits(b.runs, b.completeness, keep, b.rejects, limited)
    stale = S.stale_products(catalog, keep, permits)
    surviving = S.survivors(catalog, stale)
    new = S.new_products(b.batch, surviving)
    return Plan(keep, permits, stale, surviving, new)


def sync_rejects(b: Batch, surviving: DataFrame, new: DataFrame) -> DataFrame:
    """All that a sync sets aside: products that can't be transformed, and those whose id is taken."""
    return b.rejects.unionByName(S.taken_ids(b.batch, surviving, new), allowMissingColumns=True)


def new_records(new: DataFrame, images: DataFrame | None, options: SyncOptions) -> DataFrame:
    """New rows with their vectors and run stamp, in catalog column order.

    Only eligible rows (embeddings on, an image URL) feed the encoders: the
    text input is NULL for the others, and only their image URLs are
    resolved from the landed downloads. Text vectors are computed in place;
    image vectors once per distinct URL and joined on the URL.
    """
    gated = E.embedding_gate(new, options.embeddings_on)
    encoder = options.the_encoder()
    text_in = F.when(F.col("eligible"), E.text_input(P.info_text_of(gated)))
    rows = encoder.encode(gated.withColumn("_text", text_in), "_text", "info_embedding").drop("_text")
    if options.embeddings_on and images is not None:
        urls = gated.where("eligible").select(F.col("image_url").alias("url")).distinct()
        vectors = E.image_vectors(urls, images, encoder).withColumnRenamed("url", "_url")
        # Rows without an image URL would all meet in one key of the join.
        rows = (rows.where("eligible").join(vectors, F.col("image_url") == F.col("_url"), "left").drop("_url")
                .unionByName(rows.where("not eligible").withColumn("image_embedding", F.lit(None).cast(E.VECTOR))))
    else:
        rows = rows.withColumn("image_embedding", F.lit(None).cast(E.VECTOR))
    dim = options.dim
    return (rows.withColumn("image_embedding", E.finalize_vector(F.col("image_embedding"), dim))
                .withColumn("info_embedding", E.finalize_vector(F.col("info_embedding"), dim))
                .withColumn("created_at", F.lit(options.run_ts).cast("timestamp"))
                .select(*CATALOG_NAMES))


def run_summary(b: Batch, plan: Plan, catalog: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per store: counts of the run and its status."""
    read = b.products_read.groupBy("source").agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.col("reason")).alias("rejected"),
        F.count(F.when(F.col("reason").isNotNull() & F.col("raw_id").isNull(), 1)).alias("null_ids"))
    in_batch = b.batch.groupBy("source").agg(F.count(F.lit(1)).alias("n_batch"))
    inserted = plan.new.groupBy("source").agg(F.count(F.lit(1)).alias("inserted"))
    deleted = plan.stale.groupBy("source").agg(F.count(F.lit(1)).alias("deleted"))
    stored = catalog.groupBy("source").agg(F.count(F.lit(1)).alias("stored"))
    complete = b.completeness.select("source", "run_at", "complete")
    j = (stores.select("source")
         .join(b.runs, "source", "left")
         .join(complete, ["source", "run_at"], "left")
         .join(read, "source", "left").join(in_batch, "source", "left")
         .join(inserted, "source", "left").join(deleted, "source", "left")
         .join(stored, "source", "left"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    status = (F.when(F.col("run_at").isNull(), "no_feed")
              .when(~F.coalesce(F.col("complete"), F.lit(False)) | (z("null_ids") > 0), "incomplete")
              .when(z("n_batch") == 0, "empty")
              .otherwise("ok"))
    return j.select(
        "source", "run_at", z("read").alias("read"), z("rejected").alias("rejected"),
        (z("read") - z("rejected") - z("n_batch")).alias("duplicates"),
        z("inserted").alias("inserted"), z("deleted").alias("deleted"),
        (z("stored") - z("deleted")).alias("kept"), status.alias("status"))


@dataclass
class SyncResult:
    catalog_path: str
    run_dir: str
    committed: bool


def _stager(spark: SparkSession, run_dir: str):
    def stage(name: str, df: DataFrame) -> DataFrame:
        path = f"{run_dir}/{name}"
        C.write_table(df, path)
        return spark.read.parquet(path)
    return stage


def catalog_sync(spark: SparkSession, inputs: SyncInputs, catalog_path: str,
                 options: SyncOptions | None = None, run_dir: str | None = None,
                 phase: str = "all", runs: DataFrame | None = None) -> SyncResult:
    """Sync the catalog at ``catalog_path`` with the latest snapshots.

    ``phase`` is "all", "stage" (compute and stage only) or "commit" (apply
    a staged run). Passing the same ``run_dir`` again resumes a stopped run.
    Side tables are written under the run folder: ``rejects`` and
    ``run_summary``.
    """
    options = options or SyncOptions()
    options.check()
    if phase not in ("all", "stage", "commit"):
        raise ValueError(f"unknown phase {phase!r}")
    run_dir = run_dir or new_work_dir(spark, "sync")
    staged_marker, committed_marker = f"{run_dir}/_STAGED", f"{run_dir}/_COMMITTED"
    if C.path_exists(spark, committed_marker):
        return SyncResult(catalog_path, run_dir, True)
    if not C.path_exists(spark, staged_marker):
        if phase == "commit":
            raise RuntimeError(f"nothing staged under {run_dir}")
        _stage(spark, inputs, catalog_path, options, run_dir, runs)
        C.write_marker(spark, staged_marker)
    if phase == "stage":
        return SyncResult(catalog_path, run_dir, False)
    _commit(spark, catalog_path, run_dir)
    C.write_marker(spark, committed_marker)
    return SyncResult(catalog_path, run_dir, True)


def _stage(spark, inputs, catalog_path, options, run_dir, runs) -> None:
    stage = _stager(spark, run_dir)
    catalog = C.read_catalog(spark, catalog_path)
    b = build_batch(inputs, runs, options.limit, stage=stage)
    plan = plan_changes(b, catalog, limited=options.limit > 0)
    stale = stage("stale", plan.stale)
    permits = stage("permits", plan.permits)
    surviving = S.survivors(catalog, stale)
    planned = stage("new", plan.new)
    new = stage("new_records", new_records(S.first_source_per_id(planned), inputs.images, options))
    C.write_table(sync_rejects(b, surviving, planned), f"{run_dir}/rejects")
    plan = Plan(plan.keep, permits, stale, surviving, new)
    C.write_table(run_summary(b, plan, catalog, inputs.stores), f"{run_dir}/run_summary")
    # Parts with deletions get rewritten: their survivors plus the new rows that belong there.
    parts = stage("rewrite_parts", C.placed(stale, catalog_path).select(*C.PART_KEY).distinct())
    placed = C.placed(new, catalog_path)
    rewrite = _without(spark, catalog_path, parts, stale).unionByName(placed.join(parts, C.PART_KEY, "left_semi").select(*CATALOG_NAMES))
    C.write_table(rewrite, f"{run_dir}/rewrite")
    C.write_table(placed.join(parts, C.PART_KEY, "left_anti").select(*CATALOG_NAMES), f"{run_dir}/append")


def _without(spark: SparkSession, catalog_path: str, parts: DataFrame, stale: DataFrame) -> DataFrame:
    """The rows of some parts of the catalog that aren't stale."""
    stored = C.read_catalog(spark, catalog_path, with_part=True).join(parts, C.PART_KEY, "left_semi")
    return stored.join(stale.select("source", "id"), ["source", "id"], "left_anti").select(*CATALOG_NAMES)


def _commit(spark, catalog_path, run_dir) -> None:
    C.replace_parts(spark.read.schema(CATALOG_SCHEMA).parquet(f"{run_dir}/rewrite"), spark.read.parquet(f"{run_dir}/rewrite_parts"), catalog_path)
    # Appends are guarded by id, so repeating the commit adds nothing twice.
    append = spark.read.parquet(f"{run_dir}/append")
    stored_ids = C.read_catalog(spark, catalog_path).select("id")
    guarded = f"{run_dir}/append_guarded"
    C.write_table(append.join(stored_ids, "id", "left_anti"), guarded)
    C.append_rows(spark.read.parquet(guarded), catalog_path)


def dry_run(inputs: SyncInputs, catalog: DataFrame, limit: int = 0) -> DataFrame:
    """What one sync would change: (source, id, action) for inserts and deletes.

    Writes nothing, reads no image and calls no encoder.
    """
    if limit < 0:
        raise ValueError(f"limit must be 0 (no limit) or positive, got {limit}")
    b = build_batch(inputs, None, limit)
    plan = plan_changes(b, catalog, limited=limit > 0)
    inserts = S.first_source_per_id(plan.new).select("source", "id", F.lit("insert").alias("action"))
    deletes = plan.stale.select("source", "id", F.lit("delete").alias("action"))
    return inserts.unionByName(deletes)


def snapshot_replay(spark: SparkSession, inputs: SyncInputs, catalog_path: str,
                    options: SyncOptions | None = None, run_root: str | None = None) -> list[SyncResult]:
    """Apply every landed snapshot in run order, one sync per run time.

    At run time t only the snapshots with run_at t take part; stores without
    one are untouched at that step. Each step stamps ``created_at`` with t.
    """
    options = options or SyncOptions()
    run_root = run_root or new_work_dir(spark, "replay")
    times = inputs.feed_pages.select("run_at").distinct().orderBy("run_at")
    results = []
    for i, (t,) in enumerate(times.toLocalIterator()):
        runs = (inputs.feed_pages.where(F.col("run_at") == F.lit(t)).select("source", "run_at")
                .distinct().join(inputs.stores.select("source"), "source", "left_semi"))
        step = SyncOptions(run_ts=t, dim=options.dim, embeddings_on=options.embeddings_on,
                           limit=options.limit, encoder=options.encoder)
        results.append(catalog_sync(spark, inputs, catalog_path, step,
                                    run_dir=f"{run_root}/step-{i:05d}", runs=runs))
    return results


def _first_per_key(rows: DataFrame, key: list[str], order: list[str], reason: str) -> tuple[DataFrame, DataFrame]:
    """The row with the smallest ``order`` of each ``key``, and all others with the ``reason``.

    An aggregate finds the first rows, so copies of a hot key are combined map-side. ``_row`` tells equal rows apart.
    """
    first = rows.groupBy(*key).agg(F.min(F.struct(*order, "_row"))["_row"].alias("_first"))
    tagged = rows.join(first, key)
    is_first = F.col("_row") == F.col("_first")
    return tagged.where(is_first).drop("_first"), tagged.where(~is_first).drop("_first").withColumn("reason", F.lit(reason))


def insert_new_only(spark: SparkSession, catalog_path: str, records: DataFrame,
                    run_dir: str | None = None) -> DataFrame:
    """Append ``records`` to the catalog, leaving every stored row untouched.

    A record whose id is already stored, or whose non-empty (source,
    product_url) is held by a stored row, is not inserted: it goes to the
    ``rejects`` table of the run folder with a reason. So do records without an
    id, and those that clash with each other, exact copies included: per id, and then
    per non-empty URL, the record with the smallest (source, product_url, id) goes
    in. Each record is therefore either stored or rejected. Conflicts are
    decided against the table as staged, so running it again adds nothing.
    Returns the rejects.
    """
    run_dir = run_dir or new_work_dir(spark, "insert")
    catalog = C.read_catalog(spark, catalog_path)
    url_key = ["source", "product_url"]
    has_url = F.coalesce(F.col("product_url") != "", F.lit(False))
    ids = catalog.select("id")
    urls = catalog.where(has_url).select(*url_key).distinct()
    C.write_table(records.select(*CATALOG_NAMES, F.monotonically_increasing_id().alias("_row")), f"{run_dir}/records")
    recs = spark.read.parquet(f"{run_dir}/records")
    no_id = recs.where(F.col("id").isNull()).withColumn("reason", F.lit("no_id"))
    recs = recs.where(F.col("id").isNotNull())
    id_clash = recs.join(ids, "id", "left_semi").withColumn("reason", F.lit("duplicate_id"))
    rest = recs.join(ids, "id", "left_anti")
    url_clash = rest.where(has_url).join(urls, url_key, "left_semi").withColumn("reason", F.lit("duplicate_url"))
    rest = rest.where(has_url).join(urls, url_key, "left_anti").unionByName(rest.where(~has_url))
    by_id, id_losers = _first_per_key(rest, ["id"], [*url_key, "title"], "duplicate_id_in_batch")
    with_url, url_losers = _first_per_key(by_id.where(has_url), url_key, ["id"], "duplicate_url_in_batch")
    C.write_table(with_url.unionByName(by_id.where(~has_url)).drop("_row"), f"{run_dir}/insert")
    rejects = [part.select("source", "id", "product_url", "reason") for part in (no_id, id_clash, url_clash, id_losers, url_losers)]
    C.write_table(reduce(DataFrame.unionByName, rejects), f"{run_dir}/rejects")
    C.append_rows(spark.read.parquet(f"{run_dir}/insert"), catalog_path)
    return spark.read.parquet(f"{run_dir}/rejects")


def delete_stale(spark: SparkSession, catalog_path: str, stale: DataFrame,
                 run_dir: str | None = None) -> None:
    """Remove the ``stale`` (source, id) rows; only the parts that hold them are rewritten,
    and a part left with no rows is emptied."""
    run_dir = run_dir or new_work_dir(spark, "delete")
    stage = _stager(spark, run_dir)
    stale = stage("stale", C.placed(stale.select("source", "id"), catalog_path))
    C.replace_parts(stage("rewrite", _without(spark, catalog_path, stale.select(*C.PART_KEY).distinct(), stale)), stale, catalog_path)
