"""Build jobs: write the serving tables from the dump and the property table.

Each build writes its tables under an output folder (replacing earlier ones, so a rerun
never appends twice) and returns the main table read back. ``full_build`` runs every item
build in one job over a single parse of the dump and skips steps whose output is already
committed, so a stopped run resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe import schema as S
from kgframe.operators import bitmaps as B
from kgframe.operators import catalog as C
from kgframe.operators import dictionaries as DI
from kgframe.operators import lookups as L
from kgframe.operators import statements as ST
from kgframe.plans.statements import item_bitmaps, property_index_file
from kgframe.session import scratch_path
from kgframe.sources import dump as D
from kgframe.sources.inputs import Inputs

# Reference SQL (DuckDB, over the input tables as views) for the balance of 10 shards.
SHARD_BALANCE_SQL = f"""
SELECT shard, count(*) AS statements, count(DISTINCT qid) AS items, min(qid) AS min_qid, max(qid) AS max_qid
FROM (
  SELECT qid, CAST(least(greatest(CASE WHEN idx - 1 < 0 THEN 0 ELSE (idx - 1) // greatest(c // 10, 1) END, 0), 9)
                   AS INTEGER) AS shard
  FROM (SELECT st.qid, s.c,
               CASE WHEN s.x = s.m THEN 0 ELSE TRY_CAST(trunc((CAST(s.c AS DOUBLE) / CAST(s.x - s.m AS DOUBLE))
                    * (CAST(st.qid AS DOUBLE) - CAST(s.m AS DOUBLE))) AS BIGINT) END AS idx
        FROM (SELECT TRY_CAST(CASE WHEN regexp_full_match(id, 'Q[0-9]+') THEN substring(id, 2) END AS BIGINT) AS qid
              FROM ({DI.ITEM_MAIN_SNAKS_SQL}) x WHERE snaktype = 'value' AND datatype IS NOT NULL AND has_value) st,
             ({C.ITEM_STATS_SQL}) s) i) t
GROUP BY shard
"""

STATEMENT_COLUMNS = ["qid", "property_id", "snak_code", "datatype_code", "value_type_code", "names", "values"]


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has committed (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def _stats_frame(spark: SparkSession, stats: C.ItemStats, shards: int | None = None) -> DataFrame:
    row = stats.as_row()
    schema = "items bigint, min_id bigint, max_id bigint"
    values = [row["items"], row["min_id"], row["max_id"]]
    if shards is not None:
        schema += ", shards int, shard_width bigint"
        values += [shards, max(stats.count // shards, 1)]
    return spark.createDataFrame([tuple(values)], schema)


def write_shard_stats(spark: SparkSession, stats: C.ItemStats, shards: int, path: str) -> None:
    _write(_stats_frame(spark, stats, shards), path)


def write_sharded(rows: DataFrame, path: str, stats: C.ItemStats, shards: int) -> None:
    """Write rows with a column ``qid`` as a table cut into range shards.

    Each shard is cut further into equal id ranges, one for each task, and sorted by item, so shard
    files stay contiguous in id and their statistics let lookups skip row groups. The ranges follow
    from the stored statistics: the input is neither sampled nor computed twice."""
    spark = rows.sparkSession
    slices = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    width = max(stats.count // shards, 1)
    placed = rows.withColumn("__index", C.scaled_index_column(F.col("qid"), stats))
    placed = placed.withColumn("shard", C.shard_column("__index", stats, shards))
    within = F.expr(f"(`__index` - 1 - shard * {width}) * {slices} div {width}")
    slice_no = F.coalesce(F.least(F.greatest(within, F.lit(0)), F.lit(slices - 1)), F.lit(0))
    order = [c for c in ("shard", "qid", "property_id") if c in placed.columns]
    placed = placed.repartitionById(shards * slices, (F.col("shard") * slices + slice_no).cast("int")).sortWithinPartitions(*order)
    _write(placed.drop("__index"), path, partition_by="shard")


def write_sharded_statements(spark: SparkSession, entities: DataFrame, out: str,
                             shards: int = S.DEFAULT_SHARDS) -> DataFrame:
    """Write item statements partitioned by range shard, plus the statistics they were cut by."""
    stats = C.item_stats(entities)
    write_shard_stats(spark, stats, shards, f"{out}/shard_stats")
    write_sharded(ST.item_statements(entities).select(*STATEMENT_COLUMNS), f"{out}/item_statements", stats, shards)
    return spark.read.parquet(f"{out}/item_statements").select(*STATEMENT_COLUMNS, "shard")


def statement_shard_build(spark: SparkSession, folder: str, out: str | None = None,
                          shards: int = S.DEFAULT_SHARDS) -> DataFrame:
    """Main build: quarantine rejects, store the shard statistics, write the sharded
    statement table; return it read back."""
    inp = Inputs(spark, folder)
    out = out or scratch_path(spark, "statement-shards")
    _write(inp.dump_rejects(), f"{out}/rejects")
    return write_sharded_statements(spark, inp.entities(), out, shards)


def item_catalogue_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    inp = Inputs(spark, folder)
    out = out or scratch_path(spark, "item-catalogue")
    ents = inp.entities()
    _write(inp.dump_rejects(), f"{out}/rejects")
    stats = C.item_stats(ents)
    _write(_stats_frame(spark, stats), f"{out}/item_stats")
    _write(C.item_info(ents, stats), f"{out}/item_info")
    return spark.read.parquet(f"{out}/item_info")


def alias_index_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    inp = Inputs(spark, folder)
    out = out or scratch_path(spark, "alias-index")
    ents = inp.entities()
    _write(C.alias_index(ents), f"{out}/alias_index")
    _write(C.alias_postings(ents), f"{out}/alias_postings")
    _write(C.max_alias_length(ents), f"{out}/alias_stats")
    return spark.read.parquet(f"{out}/alias_index")


def item_bitmap_build(spark: SparkSession, folder: str, out: str | None = None,
                      words: int | None = None) -> DataFrame:
    """Bitmaps per item from the property index file; index entries that do not fit the word
    count are written aside instead of failing the build."""
    inp = Inputs(spark, folder)
    out = out or scratch_path(spark, "item-bitmap")
    index = property_index_file(inp)
    pos = B.positions(index, 0)
    w = words if words is not None else B.layout_words(pos.where(F.col("position") >= 0))
    fit, bad = B.split_fitting(pos, w)
    _write(bad, f"{out}/index_rejects")
    fitting_index = fit.select("pid", F.col("position").alias("index"))
    _write(item_bitmaps(inp.entities(), fitting_index, 0, w), f"{out}/item_bitmap")
    return spark.read.parquet(f"{out}/item_bitmap")


def type_dictionary_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    inp = Inputs(spark, folder)
    out = out or scratch_path(spark, "type-dictionaries")
    both = DI.type_dictionaries(inp.entities())
    _write(both.where(F.col("dict") == "datatype").select("code", "name"), f"{out}/datatype_dict")
    _write(both.where(F.col("dict") == "value_type").select("code", "name"), f"{out}/value_type_dict")
    dt = spark.read.parquet(f"{out}/datatype_dict").select(F.lit("datatype").alias("dict"), "code", "name")
    vt = spark.read.parquet(f"{out}/value_type_dict").select(F.lit("value_type").alias("dict"), "code", "name")
    return dt.unionByName(vt)


def property_catalogue_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Numbered property catalogue from the raw property table; unparsable rows set aside."""
    inp = Inputs(spark, folder)
    out = out or scratch_path(spark, "property-catalogue")
    _write(inp.property_item_rejects(), f"{out}/rejects")
    props = inp.property_entities()
    info = C.property_info(props)
    index = C.property_index(props).withColumnRenamed("pid", "id")
    catalogue = info.join(index, "id", "left").select("index", "id", "name", "description")
    _write(catalogue, f"{out}/property_info")
    return spark.read.parquet(f"{out}/property_info")


def property_alias_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "property-aliases")
    _write(C.property_aliases(Inputs(spark, folder).property_entities()), f"{out}/property_aliases")
    return spark.read.parquet(f"{out}/property_aliases")


def property_bitmap_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from kgframe.plans.statements import property_bitmap
    out = out or scratch_path(spark, "property-bitmap")
    _write(property_bitmap(spark, folder), f"{out}/property_bitmap")
    return spark.read.parquet(f"{out}/property_bitmap")


def property_statement_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "property-statements")
    _write(ST.property_statements(Inputs(spark, folder).property_entities()), f"{out}/property_statements")
    return spark.read.parquet(f"{out}/property_statements")


def question_batch_answers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Answer every logged question in one batch: write the answers and one status row per
    question; return the status rows."""
    inp = Inputs(spark, folder)
    out = out or scratch_path(spark, "question-batch")
    ents = inp.entities()
    coded = ST.item_statements(ents, keep_line=True)
    names = C.item_names(ents)
    props = C.property_info(inp.property_entities())
    _write(L.answer_questions(inp.lookup_requests, coded, names, props), f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    _write(L.question_status(inp.lookup_requests, coded, names, props, answers=answers), f"{out}/status")
    return spark.read.parquet(f"{out}/status")


def full_build(spark: SparkSession, folder: str, out: str | None = None,
               shards: int = S.DEFAULT_SHARDS) -> DataFrame:
    """Every item serving table from one parse of the dump, resumable step by step.

    Steps whose output already committed under ``out`` are kept, so rerunning after a stop
    only does the remaining work. Returns one row per table: table, rows, state."""
    inp = Inputs(spark, folder)
    out = out or scratch_path(spark, "full-build")
    summary = []
    # What a step was built from is kept beside it, so another dump or shard count builds anew.
    identity = str((inp.identity("dump_lines"), inp.identity("property_index_lines"), shards))

    def reusable(name: str) -> bool:
        path = f"{out}/_built/{name}"
        return committed(spark, path) and spark.read.text(path, wholetext=True).first()[0].strip() == identity

    def finished(name: str) -> None:
        spark.createDataFrame([(identity,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/_built/{name}")

    def step(name: str, build, schema=None) -> DataFrame:
        path = f"{out}/{name}"
        state = "reused"
        if not reusable(name):
            build(path)
            finished(name)
            state = "built"
        reader = spark.read.schema(schema) if schema is not None else spark.read
        summary.append((name, state))
        return reader.parquet(path)

    parsed_plan = D.parse_dump(D.spread(inp.dump_lines)).drop("json")

    def parse(p):
        parsed_plan.write.mode("overwrite").partitionBy("accepted", "type").parquet(p)
    # The parsed table is the entity table: its accepted partitions are read by every later
    # step, its rejected partition is the quarantine; nothing reads the dump again.
    parsed = step("parsed_dump", parse, parsed_plan.schema)
    step("rejects", lambda p: _write(D.rejected_lines(parsed), p))
    ents = D.accepted_entities(parsed)
    stats = C.item_stats(ents)
    step("item_stats", lambda p: _write(_stats_frame(spark, stats, shards), p))
    step("item_info", lambda p: _write(C.item_info(ents, stats), p))
    step("alias_index", lambda p: _write(C.alias_index(ents), p))
    index = property_index_file(inp)
    step("property_index", lambda p: _write(index, p))
    step("item_bitmap", lambda p: _write(item_bitmaps(ents, spark.read.parquet(f"{out}/property_index")), p))
    step("type_dictionaries", lambda p: _write(DI.type_dictionaries(ents), p))

    if reusable("statements"):
        summary.append(("statements", "reused"))
    else:
        write_sharded_statements(spark, ents, f"{out}/statements", shards)
        finished("statements")
        summary.append(("statements", "built"))

    counts = []
    for name, state in summary:
        p = f"{out}/{name}" if name != "statements" else f"{out}/statements/item_statements"
        counts.append((name, spark.read.parquet(p).count(), state))
    return spark.createDataFrame(counts, "table string, rows bigint, state string")


def shard_balance(spark: SparkSession, folder: str, shards: int = S.DEFAULT_SHARDS) -> DataFrame:
    """Per statement shard: statement rows, distinct items and the item id range, to weigh
    the cost of a shard count before building with it."""
    ents = Inputs(spark, folder).entities()
    stats = C.item_stats(ents)
    st = ST.item_statements(ents).select("qid")
    st = st.withColumn("__index", C.scaled_index_column(F.col("qid"), stats))
    st = st.withColumn("shard", C.shard_column("__index", stats, shards))
    return (st.groupBy("shard")
            .agg(F.count(F.lit(1)).alias("statements"), F.countDistinct("qid").alias("items"),
                 F.min("qid").alias("min_qid"), F.max("qid").alias("max_qid")))


def read_shard_stats(spark: SparkSession, build_out: str) -> tuple[C.ItemStats, int]:
    """The statistics a statement build cut its shards by, and its shard count."""
    r = spark.read.parquet(f"{build_out}/shard_stats").first()
    return C.ItemStats(int(r["items"]), r["min_id"], r["max_id"]), int(r["shards"])


def rows_of_items(spark: SparkSession, build_out: str, name: str, qids: DataFrame) -> DataFrame:
    """Rows of the built, sharded table ``name`` for the asked items only.

    The asked ids are routed to shards by the stored build statistics. The shards asked for
    (at most the shard count, so a proven small set) become a partition filter, so the scan
    skips every shard that cannot hold an asked item; a semi-join on (shard, qid) then keeps
    the asked items."""
    stats, shards = read_shard_stats(spark, build_out)
    routed = (qids.select("qid").distinct()
              .withColumn("__index", C.scaled_index_column(F.col("qid"), stats))
              .withColumn("shard", C.shard_column("__index", stats, shards))
              .select("shard", "qid"))
    wanted = [r[0] for r in routed.select("shard").distinct().limit(shards + 1).collect()]
    table = spark.read.parquet(f"{build_out}/{name}").where(F.col("shard").isin(wanted))
    return table.join(routed, ["shard", "qid"], "left_semi")


def statements_of_items(spark: SparkSession, build_out: str, qids: DataFrame) -> DataFrame:
    """Rows of a built statement table for the asked items only."""
    return rows_of_items(spark, build_out, "item_statements", qids)


def requested_item_statements(spark: SparkSession, folder: str, build_out: str | None = None) -> DataFrame:
    """Serve the item statements of every id request (classes, related, properties) from the
    sharded statement table, reading only the shards that hold the asked items. Builds the
    table first when ``build_out`` holds none."""
    inp = Inputs(spark, folder)
    if build_out is None or not committed(spark, f"{build_out}/item_statements"):
        build_out = build_out or scratch_path(spark, "statement-shards")
        write_sharded_statements(spark, inp.entities(), build_out)
    req = L.id_requests(inp.lookup_requests, *L.ID_KINDS).select("request_id", "qid")
    found = statements_of_items(spark, build_out, req.select("qid"))
    return req.join(found, "qid").select("request_id", *STATEMENT_COLUMNS, "shard")
