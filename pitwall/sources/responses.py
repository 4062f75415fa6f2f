"""Reading landed API responses and turning their envelopes into records.

Each landed table holds one HTTP response per row (``response_id, request,
fetched_at, landed_at, http_status, body``); ``body`` is the JSON envelope
``{"get", "parameters", "errors", "results", "response": [RECORD, ...]}``.

Records are parsed with a declared schema whose leaves are text (a JSON number
arrives as its literal text, a quoted number as the text inside the quotes),
then converted to the feed's column types. Declaring the schema skips the
inference scan, keeps the parse narrow (only the paths a job needs are
materialised), and makes absent or null parents give typed nulls.

A response is *valid* when its status is 200 and its body parses as a JSON
object whose ``response`` is an array. Redelivered copies share a
``response_id`` and are identical in every column; ``each_response_once`` leaves
them out without moving the bodies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.numbers import json_double, json_long
from pitwall.plans.feeds import ALL_FEEDS, Feed

RAW_COLUMNS = ("response_id", "request", "fetched_at", "landed_at", "http_status", "body")


def table_path(root: str, feed: Feed) -> str:
    return f"{root.rstrip('/')}/{feed.table}.parquet"


SPREAD_BYTES = 1 << 17  # stored (compressed) input per parsing task when spreading


def _stored_bytes(df: DataFrame) -> int:
    sc = df.sparkSession.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(f))  # input names arrive URL-encoded
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the cluster has cores.

    Parsing bodies is the CPU-heavy step; a landed table stored as a few large
    files would otherwise be parsed by a few tasks. Such a table is spread over
    about one task per 128 KB stored, up to two tasks per core (bodies differ
    in size, so more tasks than cores balance the load); a table of many files
    already has enough splits and is left alone (no shuffle), and a small one
    is not worth a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= cores:
        return df
    want = min(2 * cores, _stored_bytes(df) // SPREAD_BYTES)
    return df.repartition(want) if want > splits else df


#: Copies of repeated responses that are told apart by a list sent to all tasks; more are removed by a shuffle.
LISTED_COPIES = 1 << 19


def each_response_once(df: DataFrame, path: str) -> DataFrame:
    """The rows of ``df``, which reads the table at ``path``, without copies of a ``response_id``.

    Only ids and row positions are gathered to find the copies, so the bodies stay
    where they are. Where a table holds more copies than can be listed, whole rows are
    compared instead.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    ids = df.sparkSession.read.parquet(path).select("response_id", place.alias("place"))
    repeated = ids.groupBy("response_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    if (repeated.agg(F.sum("n")).first()[0] or 0) > LISTED_COPIES:
        return df.distinct()
    at = df.select("*", place.alias("_place"))
    same = (at["response_id"] == repeated["response_id"]) & (at["_place"] != repeated["first"])
    return at.join(F.broadcast(repeated), same, "left_anti").drop("_place")


def read_responses(spark: SparkSession, root: str, feed: Feed, columns=RAW_COLUMNS,
                   spread_out: bool = False, once: bool = False) -> DataFrame:
    """The landed responses of one feed, with only the named columns read.

    ``spread_out``: spread a table stored in few splits before a CPU-heavy parse.
    ``once``: leave out copies of a response.
    """
    df = spark.read.parquet(table_path(root, feed))
    df = each_response_once(df, table_path(root, feed)).select(*columns) if once else df.select(*columns)
    return spread(df) if spread_out else df


def read_all_responses(spark: SparkSession, root: str, columns=RAW_COLUMNS,
                       feeds=ALL_FEEDS, spread_out: bool = False, once: bool = False) -> DataFrame:
    """All feeds stacked, with a leading ``feed`` column (table name without ``_responses``)."""
    parts = [read_responses(spark, root, f, columns, spread_out, once).select(F.lit(f.name).alias("feed"), *columns)
             for f in feeds]
    return reduce(DataFrame.unionByName, parts)


def _tree(paths) -> dict:
    tree: dict = {}
    for p in paths:
        node = tree
        parts = p.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
            if node is None:
                raise ValueError(f"path {p} runs through a leaf")
        node.setdefault(parts[-1], None)
    return tree


def _struct(tree: dict, leaf: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField(k, leaf if v is None else _struct(v, leaf), True) for k, v in sorted(tree.items())
    ])


def record_schema(paths, leaf: T.DataType = T.StringType()) -> T.StructType:
    """Struct schema that holds exactly the given dotted paths, with ``leaf`` typed leaves."""
    return _struct(_tree(paths), leaf)


def envelope_schema(feed: Feed, record_type: T.DataType, extra=()) -> T.StructType:
    """Envelope schema for a feed; ``extra`` top-level envelope fields are read as raw text."""
    inner = T.ArrayType(record_type, True)
    if feed.nested:
        inner = T.ArrayType(T.StructType([T.StructField("response", inner, True)]), True)
    fields = [T.StructField("response", inner, True)]
    fields += [T.StructField(name, T.StringType(), True) for name in extra]
    return T.StructType(fields)


def convert(c: Column, type_name: str) -> Column:
    """Typed value of a text leaf: numbers from JSON numbers or numeric text, text unchanged."""
    if type_name == "bigint":
        return json_long(c)
    if type_name == "double":
        return json_double(c)
    if type_name == "string":
        return c
    raise ValueError(type_name)


#: Key of an object put after a body to see whether the body ends where it should.
_END = "end of body"


def json_object(body: Column, kind: T.DataType, accept=lambda doc: F.lit(True)) -> Column:
    """``body`` parsed as ``kind`` if it is exactly one JSON object (and ``accept`` holds for it), else null.

    A JSON reader stops after the first value, so text after it would go unnoticed.
    The body is read as an array with a closing object. Only a body of one object
    gives two elements of which the second is that object; one that closes the
    array itself, or holds the object's key, is refused.
    """
    struct = isinstance(kind, T.StructType)
    marked = T.StructType([*kind.fields, T.StructField(_END, T.StringType())]) if struct else kind
    both = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{_END}":"1"}}]')), T.ArrayType(marked),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def whole(a: Column) -> Column:
        return (F.size(a) == 2) & F.get(a, F.lit(1))[_END].isNotNull() & ~body.contains(_END) & accept(F.get(a, F.lit(0)))

    def unmarked(a: Column) -> Column:
        doc = F.get(a, F.lit(0))
        return F.struct(*[doc[f.name].alias(f.name) for f in kind.fields]) if struct else doc

    # Working on an array of one keeps the parse a single expression, worked out once.
    return F.get(F.transform(F.filter(F.array(both), whole), unmarked), F.lit(0))


def _document(feed: Feed, record_type: T.DataType, extra) -> Column:
    """The envelope in ``body``; elements that aren't objects are null records and don't disturb the others."""
    def records(array: Column) -> Column:
        if not isinstance(record_type, T.StructType):
            return array
        return F.transform(array, lambda r: F.when(r.startswith("{"), F.from_json(r, record_type)))

    def whole(doc: Column) -> Column:
        found = doc["response"].isNotNull()
        return found & ~F.exists(doc["response"], lambda e: e["response"].isNull()) if feed.nested else found

    direct = json_object(F.col("body"), envelope_schema(feed, record_type, extra), lambda doc: F.coalesce(whole(doc), F.lit(False)))
    # Only where an array did not parse as records: read its elements as text first, then each on its own.
    listed = T.StructType([T.StructField("response", T.ArrayType(T.StringType()))])
    texts = json_object(F.col("body"), T.StructType(listed.fields + [T.StructField(name, T.StringType()) for name in extra]))
    response = texts["response"]
    response = F.transform(response, lambda e: F.when(e.startswith("{"), F.struct(
        records(F.from_json(e, listed)["response"]).alias("response")))) if feed.nested else records(response)
    return F.coalesce(direct, F.struct(response.alias("response"), *[texts[name].alias(name) for name in extra]))


def valid_documents(df: DataFrame, feed: Feed, record_type: T.DataType, extra=(),
                    status_ok: bool = True) -> DataFrame:
    """Parse ``body`` into ``doc`` and keep valid responses only."""
    if status_ok:
        df = df.filter(F.col("http_status") == 200)
    return df.withColumn("doc", _document(feed, record_type, extra)).drop("body").filter(F.col("doc.response").isNotNull())


def explode_records(df: DataFrame, feed: Feed, with_position: bool = False) -> DataFrame:
    return _sql_null_records(_explode(df, feed, with_position))


def _explode(df: DataFrame, feed: Feed, with_position: bool) -> DataFrame:
    """One row per record (``rec``); for nested feeds one per inner record.

    Null and empty arrays add no rows; a null element gives a row with ``rec`` null.
    ``pos`` (with_position) orders records within a response.
    """
    if not feed.nested:
        if with_position:
            return df.select("*", F.posexplode("doc.response").alias("pos", "rec")).drop("doc")
        return df.select("*", F.explode("doc.response").alias("rec")).drop("doc")
    outer = df.select("*", F.posexplode("doc.response").alias("opos", "env")).drop("doc")
    if with_position:
        inner = outer.select("*", F.posexplode("env.response").alias("ipos", "rec"))
        return inner.withColumn("pos", F.col("opos") * F.lit(1 << 32) + F.col("ipos")).drop("env", "opos", "ipos")
    return outer.select("*", F.explode("env.response").alias("rec")).drop("env", "opos")


def _sql_null_records(df: DataFrame) -> DataFrame:
    """A JSON null element parsed as a variant is a variant null; make it a SQL null."""
    if isinstance(df.schema["rec"].dataType, T.VariantType):
        return df.withColumn("rec", F.when(~F.is_variant_null("rec"), F.col("rec")))
    return df


def record_texts(df: DataFrame, feed: Feed, with_position: bool = False) -> DataFrame:
    """One row per record of the valid responses in ``df``: ``rec`` is the record's JSON
    text (null for a null element) and ``v`` the record parsed as a variant.

    Bodies are first parsed with text records, which tolerates any malformed
    body; only the well-formed record texts are then parsed as variants, which
    keep JSON kinds and sort object keys (so equal records give equal text).
    """
    docs = valid_documents(df, feed, T.StringType())
    recs = explode_records(docs, feed, with_position=with_position)
    return recs.withColumn("v", F.try_parse_json("rec"))


def feed_records(spark: SparkSession, root: str, feed: Feed, columns=None, *,
                 meta=("response_id", "fetched_at"), once: bool = False,
                 keep_null: bool = False, with_position: bool = False,
                 present: dict | None = None) -> DataFrame:
    """Typed flat records of a feed's valid responses.

    ``columns``: flat column names (default: all, in feed order).
    ``meta``: landed-row columns carried along (e.g. ``response_id``, ``fetched_at``).
    ``once``: count each ``response_id`` once (needed when rows are counted;
    latest-per-key and distinct counts do not need it, which saves a pass over the ids).
    ``keep_null``: keep null elements as all-null rows (flatten semantics).
    ``present``: extra ``{name: path}`` booleans, true when the object at
    ``path`` (a parent of requested leaves) is present and not null.
    """
    fields = [feed.field(c) for c in (columns or feed.columns)]
    needed = list(dict.fromkeys([*meta, "http_status", "body"]))
    df = read_responses(spark, root, feed, needed, spread_out=True, once=once)
    return records_from(df, feed, [f.name for f in fields], meta=meta, keep_null=keep_null,
                        with_position=with_position, present=present)


def records_from(df: DataFrame, feed: Feed, columns=None, *, meta=("response_id", "fetched_at"),
                 keep_null: bool = False, with_position: bool = False,
                 present: dict | None = None, status_ok: bool = True) -> DataFrame:
    """Typed flat records of the valid responses in ``df`` (a batch or a stream of landed rows).

    ``status_ok``: look at the HTTP status; documents read from files have none.
    """
    fields = [feed.field(c) for c in (columns or feed.columns)]
    df = valid_documents(df, feed, record_schema([f.path for f in fields]), status_ok=status_ok)
    df = explode_records(df, feed, with_position=with_position)
    if not keep_null:
        df = df.filter(F.col("rec").isNotNull())
    out = [F.col(m) for m in meta]
    if with_position:
        out.append(F.col("pos"))
    out += [convert(F.col("rec." + f.path), f.type).alias(f.name) for f in fields]
    out += [F.col("rec." + p).isNotNull().alias(name) for name, p in (present or {}).items()]
    return df.select(*out)
