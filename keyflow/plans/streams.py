"""Streaming jobs: the feed, tables and topics read with ``readStream``.

Each job builds a Structured Streaming query, runs it over all available
input (``availableNow``; the same query runs continuously with another
trigger) with its state and progress in a checkpoint folder, and returns the
sink's contents read back as a batch DataFrame. Outputs and checkpoints live
under ``out_dir`` (default: a new folder under the shared root), so a stopped
job resumes where it left off when started again with the same ``out_dir``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.accumulators import Accumulator, accumulate, top
from keyflow.functions.codecs import csv_readings, csv_text_field, double_text
from keyflow.functions.readings import parse_readings, validate_lines
from keyflow.functions.records import decode_persons, decode_startup_logs, local_time_parts, only_ok
from keyflow.functions.text import explode_tokens
from keyflow.operators import alerts, changelog, routes
from keyflow.operators.aggregates import epoch_time
from keyflow.operators.ordering import ARRIVAL_ORDER
from keyflow.plans import feed
from keyflow.plans.messages import MESSAGE_ORDER, PERSON_STORE, STARTUP_MESSAGES, STARTUP_RECORD
from keyflow.session import new_run_dir, use_utc
from keyflow.sinks import jdbc, search_index
from keyflow.sinks.batches import batch_folder_writer, read_batches
from keyflow.sinks.files import EXACT_CSV_OPTIONS, EXACT_CSV_READ_OPTIONS, escaped, unescaped, write_routes
from keyflow.sources.tables import READINGS_CSV_SCHEMA, read_stream_table, read_table
from keyflow.sources.topics import FolderTopic, require_distinct
from keyflow.streaming import processors
from keyflow.streaming.arrivals import DEFAULT_WAIT_SEC, run_in_order
from keyflow.streaming.event_windows import trailing_rows, tumbling_windows
from keyflow.streaming.keyed import KeyedRule, run_keyed
from keyflow.streaming.outputs import run_to_outputs
from keyflow.streaming.rises import sustained_rises
from keyflow.streaming.run import run_available, run_with_timers, use_rocksdb_state

ARRIVAL = ["arrived_at", "msg_id"]
# The longest text that the embedded database can compare.
DERBY_TEXT = "VARCHAR(32672)"


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


def _feed_stream(spark: SparkSession, data_dir: str, columns=("msg_id", "arrived_at", "line")):
    return read_stream_table(spark, data_dir, "reading_lines", list(columns))


def _readings_stream(spark: SparkSession, data_dir: str):
    return read_stream_table(spark, data_dir, "readings", ["line_no", "sensor_id", "ts_sec", "temp"])


# ---------------------------------------------------------------- text


def word_count_line_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running word count over a stream of lines; returns the final count per word.

    The aggregation keeps one count per word in the state store and emits the
    words it changed in each micro-batch (update mode). Each batch of updates
    lands in its own folder, so a replayed batch overwrites itself; the final
    count of a word is its largest emitted count.
    """
    out = _out(spark, "word_count_stream", out_dir)
    use_rocksdb_state(spark)
    lines = read_stream_table(spark, data_dir, "text_lines", ["line_id", "line"])
    counts = explode_tokens(lines, keep_empty=False).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(f"{out}/updates"))
    run_available(writer, f"{out}/checkpoint")
    updates = read_batches(spark, f"{out}/updates", "word string, cnt long")
    return updates.groupBy("word").agg(F.max("cnt").alias("cnt"))


# ---------------------------------------------------------------- readings table


def sensor_count_retract_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running row count per sensor as an append-only retract change log."""
    rows = _readings_stream(spark, data_dir).where(F.col("sensor_id").isNotNull())
    rows = rows.select("sensor_id", "line_no", F.lit(1).cast("long").alias("rows"))
    rule = KeyedRule(
        lambda rows, chunk: changelog.running_counts(rows, "sensor_id", ["line_no"], chunk, F.col("rows")),
        lambda rows: changelog.count_change_rows(rows, "sensor_id", "line_no"),
        {"rows": "running_rows"},
    )
    out = _out(spark, "count_changes", out_dir)
    return run_keyed(rows, "sensor_id", out, rule, ["line_no"], F.col("line_no"), wait=0)


def readings_to_csv_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the reading table as an insert-only stream into headerless CSV files.

    The CSV file sink only accepts append output, so an updating result is
    refused when the query starts. Values round-trip exactly, line breaks and the
    text of the null marker included.
    """
    out = _out(spark, "readings_csv", out_dir)
    src = _readings_stream(spark, data_dir).select("sensor_id", "ts_sec", "temp")
    writer = escaped(src).writeStream.format("csv").options(**EXACT_CSV_OPTIONS).option("path", f"{out}/csv").outputMode("append")
    run_available(writer, f"{out}/checkpoint")
    return unescaped(spark.read.schema(READINGS_CSV_SCHEMA).options(**EXACT_CSV_READ_OPTIONS).csv(f"{out}/csv"))


def _running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _readings_stream(spark, data_dir).where(F.col("sensor_id").isNotNull())
    return src.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"))


def sensor_count_index_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, bulk_size: int = search_index.DEFAULT_BULK_SIZE
) -> DataFrame:
    """One search document ``{id, count}`` per sensor, upserted by sensor id."""
    out = _out(spark, "count_index", out_dir)
    use_rocksdb_state(spark)
    transport = search_index.BulkFileTransport(f"{out}/index")
    counts = _running_counts(spark, data_dir).select(
        F.col("sensor_id").alias("id"), F.col("cnt").alias("count"), F.col("sensor_id").alias("_doc_id")
    )
    send = search_index.bulk_writer(transport, "sensor", ["id", "count"], "_doc_id", upsert=True, bulk_size=bulk_size)
    run_available(counts.writeStream.outputMode("update").foreachBatch(send), f"{out}/checkpoint")
    docs = search_index.read_index(spark, f"{out}/index", "sensor", "id string, count long")
    return docs.select("doc_id", "id", "count")


def sensor_count_db_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A database table ``sensor_count(id, cnt)`` kept equal to the running count per sensor."""
    out = _out(spark, "count_db", out_dir)
    use_rocksdb_state(spark)
    target = jdbc.JdbcTable(
        url=f"jdbc:derby:{out}/db;create=true",
        table="sensor_count",
        keys=("id",),
        column_types={"id": f"{DERBY_TEXT} NOT NULL", "cnt": "BIGINT NOT NULL"},
        driver=jdbc.DERBY_DRIVER,
    )
    jdbc.create_from(spark.createDataFrame([], "id string, cnt long"), target)
    counts = _running_counts(spark, data_dir).select(F.col("sensor_id").alias("id"), "cnt")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        jdbc.merge_batch(batch, target, batch_id, update_columns=["cnt"])

    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{out}/checkpoint")
    return jdbc.read_table(spark, target).select("id", "cnt")


def threshold_split_readings(
    spark: SparkSession, data_dir: str, threshold: float = 30.0, out_dir: str | None = None
) -> DataFrame:
    """Write main and side rows of the reading table to two folders and read both back."""
    from keyflow.plans.readings_table import threshold_split

    out = _out(spark, "threshold_split", out_dir)
    write_routes(threshold_split(spark, data_dir, threshold), f"{out}/routes")
    return spark.read.parquet(f"{out}/routes").select("line_no", "sensor_id", "ts_sec", "temp", "route")


def sensor_user_aggregates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    own: Accumulator | None = None,
) -> DataFrame:
    """A user's own aggregate of each sensor's temperatures, kept current on a stream.

    By default the two highest temperatures. Each micro-batch writes the new results of the
    sensors that it touches; returned are the latest of every sensor.
    """
    out = _out(spark, "user_aggregates", out_dir)
    use_rocksdb_state(spark)
    own = own or top(2)
    current = accumulate(_readings_stream(spark, data_dir), "sensor_id", "temp", own)
    run_available(current.writeStream.outputMode("update").foreachBatch(batch_folder_writer(f"{out}/updates")), f"{out}/checkpoint")
    updates = read_batches(spark, f"{out}/updates", f"sensor_id string, {own.schema}")
    latest = updates.groupBy("sensor_id").agg(F.max("batch_id").alias("batch_id"))
    return updates.join(latest, ["sensor_id", "batch_id"]).drop("batch_id")


# ---------------------------------------------------------------- feed


def sensor_threshold_side_output(
    spark: SparkSession, data_dir: str, threshold: float = 30.0, out_dir: str | None = None
) -> DataFrame:
    """Deliver parsed feed readings above the threshold to one output and all others to a second."""
    columns = ["msg_id", "sensor_id", "ts_sec", "temp"]
    routed = run_to_outputs(
        _feed_stream(spark, data_dir, ("msg_id", "line")),
        _out(spark, "threshold_routes", out_dir),
        lambda lines: routes.with_threshold_route(
            parse_readings(feed.spread(lines), keep=("msg_id",), min_length=20), "temp", threshold
        ),
        {name: (F.col("route") == name, columns) for name in ("main", "side")},
    )
    main, side = (routed[name].withColumn("route", F.lit(name)) for name in ("main", "side"))
    return main.unionByName(side)


def reading_line_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every line of the feed: good ones go to a typed table, bad ones to a quarantine.

    The quarantine has the line with the reason, and ``counts`` the number of both.
    Returns one row for each line.
    """
    checked = run_to_outputs(
        _feed_stream(spark, data_dir, ("msg_id", "line")),
        _out(spark, "line_check", out_dir),
        lambda lines: validate_lines(feed.spread(lines), keep=("msg_id", "line")),
        {"table": (F.col("ok"), ["msg_id", "sensor_id", "ts_sec", "temp"]), "quarantine": (~F.col("ok"), ["msg_id", "line", "reason"])},
    )
    return _good_and_bad(checked, ["msg_id"], "sensor_id string, ts_sec long, temp double")


def _good_and_bad(checked: dict[str, DataFrame], ids: list[str], fields: str) -> DataFrame:
    """Rows of ``table`` and ``quarantine`` with ``ok``, their fields and the reason."""
    fields = [field.split() for field in fields.split(", ")]
    good = checked["table"].select(*ids, F.lit(True).alias("ok"), *[name for name, _ in fields], F.lit(None).cast("string").alias("reason"))
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in fields]
    return good.unionByName(checked["quarantine"].select(*ids, F.lit(False).alias("ok"), *missing, "reason"))


def sensor_jump_alert_stream(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 10.0,
    out_dir: str | None = None,
    wait_sec: int = DEFAULT_WAIT_SEC,
    ended: bool = True,
) -> DataFrame:
    """Jump alerts on the line stream, in arrival order whatever order the stream delivers.

    Unless the input has ``ended``, alerts are left out while a reading that arrived before
    them may still turn up.
    """
    rule = KeyedRule(
        lambda rows, chunk: alerts.with_previous(rows, "sensor_id", list(ARRIVAL_ORDER), chunk),
        lambda rows: alerts.jumps(rows, threshold=threshold).select("msg_id", "sensor_id", "prev_temp", "temp"),
    )
    return run_keyed(
        _feed_stream(spark, data_dir), "sensor_id", _out(spark, "jump_alerts", out_dir), rule, wait=wait_sec * 1_000_000,
        ended=ended, prepare=lambda lines: alerts.usable(_parsed(lines, min_length=20), "sensor_id", "temp"),
    )


def _parsed(lines: DataFrame, min_length: int | None = None) -> DataFrame:
    """The readings of a micro-batch of lines."""
    return parse_readings(feed.spread(lines), keep=("msg_id", "arrived_at"), min_length=min_length)


def jump_alerts_to_topic(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 10.0,
    out_dir: str | None = None,
    input_topic: str = "readings",
    output_topic: str = "jump_alerts",
    wait_sec: int = DEFAULT_WAIT_SEC,
    ended: bool = True,
) -> DataFrame:
    """Publish the line stream's jump alerts as CSV messages ``sensor,prev,temp``.

    A message cannot be taken back, so an alert is held until the feed has got ``wait_sec``
    further, or until the input has ``ended``: readings between the two that it compares may
    still turn up until then. Alerts that were published before are not sent again.
    """
    require_distinct(input_topic, output_topic)
    out = _out(spark, "jump_alert_topic", out_dir)
    topic = FolderTopic(f"{out}/topics", output_topic)
    found = sensor_jump_alert_stream(spark, data_dir, threshold, f"{out}/alerts", wait_sec, ended)
    value = F.concat_ws(",", csv_text_field(F.col("sensor_id")), double_text(F.col("prev_temp")), double_text(F.col("temp")))
    topic.append_new(found.select(F.col("msg_id").cast("string").alias("key"), value.alias("value")))
    return topic.read(spark).select(F.col("key").cast("bigint").alias("msg_id"), "value")


def topic_csv_relay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_topic: str = "readings",
    output_topic: str = "sensor_temps",
) -> DataFrame:
    """Relay CSV sensor messages to another topic as ``sensor_id,temp`` messages."""
    require_distinct(input_topic, output_topic)
    out = _out(spark, "csv_relay", out_dir)
    messages = _feed_stream(spark, data_dir, ("msg_id", "line"))
    value = F.concat(csv_text_field(F.col("sensor_id")), F.lit(","), double_text(F.col("temp")))
    records = csv_readings(messages, "line", ["msg_id"]).select(F.col("msg_id").cast("string").alias("key"), value.alias("value"))
    topic = FolderTopic(f"{out}/topics", output_topic)
    run_available(topic.write_stream(records), f"{out}/checkpoint")
    return topic.read(spark).select(F.col("key").cast("bigint").alias("msg_id"), "value")


def reading_feed_to_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the feed into a table partitioned by event date, quarantining bad lines.

    Two file-sink queries share the source: good lines go to the typed table,
    bad lines (with their raw text and reason) to the quarantine. The file
    sink's commit log makes each exactly-once across stops and restarts.
    """
    use_utc(spark)
    out = _out(spark, "feed_table", out_dir)
    lines = _feed_stream(spark, data_dir, ("msg_id", "arrived_at", "line"))
    checked = validate_lines(lines, keep=("msg_id", "arrived_at", "line"))
    good = routes.keep_rows(checked, F.col("ok"), ["msg_id", "arrived_at", "sensor_id", "ts_sec", "temp"])
    good = good.withColumn("event_date", F.to_date(epoch_time("ts_sec")))
    bad = routes.keep_rows(checked, ~F.col("ok"), ["msg_id", "line", "reason"])
    table_w = good.writeStream.format("parquet").partitionBy("event_date").option("path", f"{out}/table")
    quarantine_w = bad.writeStream.format("parquet").option("path", f"{out}/quarantine")
    run_available(table_w.outputMode("append"), f"{out}/checkpoint_table")
    run_available(quarantine_w.outputMode("append"), f"{out}/checkpoint_quarantine")
    table = spark.read.parquet(f"{out}/table")
    return table.select("msg_id", "arrived_at", "sensor_id", "ts_sec", "temp", F.col("event_date").cast("date"))


def sensor_sustained_rise_alerts(
    spark: SparkSession, data_dir: str, duration_sec: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Rise-then-no-fall alerts on processing time from the line stream.

    Each sensor's last value and pending deadline live in state; the deadline
    is a processing-time state timeout, so the alert fires even when the
    sensor goes silent. Returns ``(sensor_id, armed_at, fired_at, message)``.
    """
    out = _out(spark, "rise_alerts", out_dir)
    use_rocksdb_state(spark)
    lines = _feed_stream(spark, data_dir)
    parsed = parse_readings(lines, keep=("msg_id", "arrived_at"), min_length=20)
    func, schema, state = processors.sustained_rise_processing_time("sensor_id", ARRIVAL, "temp", duration_sec * 1000)
    fired = parsed.groupBy("sensor_id").applyInPandasWithState(func, schema, state, "append", "ProcessingTimeTimeout")
    writer = fired.writeStream.format("parquet").option("path", f"{out}/alerts").outputMode("append")
    run_with_timers(writer, f"{out}/checkpoint", settle_s=duration_sec + 2)
    back = spark.read.schema(schema).parquet(f"{out}/alerts")
    return back.select(
        "sensor_id",
        F.timestamp_millis("armed_at_ms").alias("armed_at"),
        F.timestamp_millis("fired_at_ms").alias("fired_at"),
        F.format_string("sensor %s: temperature rose and has not fallen for %d seconds", "sensor_id", F.lit(duration_sec)).alias(
            "message"
        ),
    )


def sustained_rise_alerts_arrival_clock(
    spark: SparkSession, data_dir: str, duration_sec: int = 10, out_dir: str | None = None, wait_sec: int = DEFAULT_WAIT_SEC
) -> DataFrame:
    """Rise-then-no-fall alerts on the line stream, with arrival time as the timer clock.

    An alert is raised once the feed has passed its deadline, also if the sensor has gone
    silent. Deadlines still pending when the input ends are raised then.
    """
    use_utc(spark)
    results, _ = run_in_order(
        _feed_stream(spark, data_dir), _out(spark, "rises", out_dir), sustained_rises(duration_sec * 1_000_000),
        wait_sec * 1_000_000, prepare=lambda lines: alerts.usable(_parsed(lines, min_length=20), "sensor_id", "temp"),
    )
    return results.select(
        "sensor_id",
        F.timestamp_micros("armed_at").alias("armed_at"),
        F.timestamp_micros("fired_at").alias("fired_at"),
        alerts.rise_message(F.col("sensor_id"), F.lit(f"{duration_sec} seconds")).alias("message"),
    )


# ---------------------------------------------------------------- person messages


def _person_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream_table(spark, data_dir, "person_messages", ["kafka_partition", "kafka_offset", "kafka_ts", "value"])


def person_message_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode person messages into a table, and quarantine rejected ones with their reason.

    Returns one row for each message.
    """
    ids = ["kafka_partition", "kafka_offset"]
    checked = run_to_outputs(
        _person_stream(spark, data_dir),
        _out(spark, "person_check", out_dir),
        lambda messages: decode_persons(messages, keep=(*ids, "value")),
        {"table": (F.col("ok"), [*ids, "name", "age", "sex"]), "quarantine": (~F.col("ok"), [*ids, "value", "reason"])},
    )
    return _good_and_bad(checked, ids, "name string, age long, sex string")


def startup_log_decode(spark: SparkSession, data_dir: str, time_zone: str = "UTC", out_dir: str | None = None) -> DataFrame:
    """Decode app start-up messages into a table, stamped with the local time of ``ts``.

    Messages that are not JSON objects are set aside in ``quarantine`` with their reason.
    """
    ids = ["kafka_partition", "kafka_offset"]
    checked = run_to_outputs(
        read_stream_table(spark, data_dir, STARTUP_MESSAGES, [*ids, "value"]),
        _out(spark, "startup_check", out_dir),
        lambda messages: decode_startup_logs(messages, keep=(*ids, "value")).select("*", *local_time_parts(F.col("ts"), time_zone)),
        {"table": (F.col("ok"), STARTUP_RECORD), "quarantine": (~F.col("ok"), [*ids, "value", "reason"])},
    )
    return checked["table"]


def person_messages_to_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, bulk_size: int = search_index.DEFAULT_BULK_SIZE
) -> DataFrame:
    """Index every decoded person message as an all-string document without id.

    Returns the index's documents read back, one per kept delivery.
    """
    out = _out(spark, "person_index", out_dir)
    src = _person_stream(spark, data_dir)
    dec = only_ok(decode_persons(src, keep=("kafka_partition", "kafka_offset")))
    # Every value is a string; the message coordinates ride along for tracing.
    docs = dec.select(
        F.col("kafka_partition").cast("string").alias("kafka_partition"),
        F.col("kafka_offset").cast("string").alias("kafka_offset"),
        "name",
        F.col("age").cast("string").alias("age"),
        "sex",
    )
    transport = search_index.BulkFileTransport(f"{out}/index")
    send = search_index.bulk_writer(
        transport, "person", ["kafka_partition", "kafka_offset", "name", "age", "sex"], None, bulk_size=bulk_size
    )
    run_available(docs.writeStream.foreachBatch(send), f"{out}/checkpoint")
    back = search_index.read_index(
        spark, f"{out}/index", "person", "kafka_partition string, kafka_offset string, name string, age string, sex string"
    )
    return back.select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        "name",
        "age",
        "sex",
    )


def person_index_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, bulk_size: int = search_index.DEFAULT_BULK_SIZE
) -> DataFrame:
    """One document per person name holding its latest message, upserted by name.

    The stream's state holds each name's latest message by message order, so an old
    message that turns up late does not replace a newer one.
    """
    out = _out(spark, "person_upsert", out_dir)
    src = _person_stream(spark, data_dir)
    dec = only_ok(decode_persons(src, keep=MESSAGE_ORDER)).where(F.col("name").isNotNull())
    transport = search_index.BulkFileTransport(f"{out}/index")
    send_docs = search_index.bulk_writer(transport, "person", ["name", "age", "sex"], "name", upsert=True, bulk_size=bulk_size)

    use_rocksdb_state(spark)
    last = dec.groupBy("name").agg(F.max_by(F.struct("age", "sex"), F.struct(*MESSAGE_ORDER)).alias("m"))
    docs = last.select("name", F.col("m.age").cast("string").alias("age"), F.col("m.sex").alias("sex"))
    run_available(docs.writeStream.outputMode("update").foreachBatch(send_docs), f"{out}/checkpoint")
    back = search_index.read_index(spark, f"{out}/index", "person", "name string, age string, sex string")
    return back.select("doc_id", "name", "age", "sex")


def person_messages_to_db_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply person messages to the database table ``person``: update age by name, else insert.

    The table starts as the stored person table. A stored name takes the age of
    its last message, a new one also the sex of its first, in message order. The
    stream's state holds both for each name, so what a micro-batch writes does not
    depend on what the table holds, and a repeated one changes nothing. Messages
    without a name match nothing: each is inserted once, known by its position in
    the topic. Names and sexes of more
    than 32,672 characters are refused by the database.
    """
    out = _out(spark, "person_db", out_dir)
    target = jdbc.JdbcTable(
        url=f"jdbc:derby:{out}/db;create=true",
        table="person",
        keys=("name",),
        column_types={"name": DERBY_TEXT, "age": "BIGINT", "sex": DERBY_TEXT, "message": "VARCHAR(64)"},
        driver=jdbc.DERBY_DRIVER,
    )
    persons = read_table(spark, data_dir, PERSON_STORE, ["name", "age", "sex"])
    jdbc.create_from(persons.withColumn("message", F.lit(None).cast("string")), target)
    dec = only_ok(decode_persons(_person_stream(spark, data_dir), keep=MESSAGE_ORDER))
    stored_names = persons.select("name").where("name is not null").distinct().withColumn("stored", F.lit(True))
    use_rocksdb_state(spark)
    order = F.struct(*MESSAGE_ORDER)
    position = F.when(F.col("name").isNull(), F.concat_ws(":", "kafka_partition", "kafka_offset"))
    known = dec.groupBy("name", position.alias("message")).agg(
        F.max_by(F.struct("age"), order)["age"].alias("age"), F.min_by(F.struct("sex"), order)["sex"].alias("sex")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = batch.join(stored_names, "name", "left").select("name", "age", "sex", "message", "stored").persist()
        by_message = replace(target, keys=("message",))
        for rows, table, update in (
            (changed.where("stored"), target, ["age"]),
            (changed.where("stored is null and name is not null"), target, ["age", "sex"]),
            (changed.where("name is null"), by_message, ["age"]),
        ):
            jdbc.merge_batch(rows.drop("stored"), table, batch_id, update_columns=update)
        changed.unpersist()

    run_available(known.writeStream.outputMode("update").foreachBatch(apply), f"{out}/checkpoint")
    return jdbc.read_table(spark, target).select("name", "age", "sex")


def _event_windows(
    spark: SparkSession, data_dir: str, out: str, size_sec: int, delay_sec: int, lateness_sec: int, wait_sec: int, deliver=None
) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    use_rocksdb_state(spark)
    job = tumbling_windows(size_sec, delay_sec, lateness_sec)
    return run_in_order(_feed_stream(spark, data_dir), out, job, wait_sec * 1_000_000, deliver=deliver, prepare=_parsed)


def sensor_window_min_last_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_sec: int = 15,
    delay_sec: int = 3,
    lateness_sec: int = 60,
    wait_sec: int = DEFAULT_WAIT_SEC,
) -> DataFrame:
    """Lowest and last value per sensor and window, kept right while late rows come in.

    The stream publishes a first result for each window and a corrected one for each row
    that turns up within the allowed lateness (``results``), and sets rows aside that come
    after that (``late``). Returns the last result of every window.
    """
    out = _out(spark, "window_min_last", out_dir)
    results, _ = _event_windows(spark, data_dir, out, window_sec, delay_sec, lateness_sec, wait_sec)
    last = results.groupBy("sensor_id", "window_end_sec").agg(F.max_by(F.struct("min_temp", "last_ts_sec"), "seq").alias("r"))
    return last.select("sensor_id", epoch_time("window_end_sec").alias("window_end"), "r.min_temp", "r.last_ts_sec")


def window_count_avg_to_db(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, wait_sec: int = DEFAULT_WAIT_SEC
) -> DataFrame:
    """Per sensor 10-second window count and mean, kept in a database table.

    Windows are upserted by ``(sensor_id, window_end)`` when the watermark passes their
    end by 3 s, and again whenever a row within one minute of lateness corrects them.
    Later rows go to the folder ``late``. A repeated micro-batch upserts the same values.
    Sensor ids of more than 32,672 characters are refused by the database.
    """
    out = _out(spark, "window_db", out_dir)
    # SQL DOUBLE columns cannot hold NaN, so the mean is stored as its exact
    # decimal text and read back as a double.
    target = jdbc.JdbcTable(
        url=f"jdbc:derby:{out}/db;create=true",
        table="sensor_window",
        keys=("sensor_id", "window_end_sec"),
        column_types={"sensor_id": DERBY_TEXT, "window_end_sec": "BIGINT", "cnt": "BIGINT", "avg_temp": "VARCHAR(64)"},
        driver=jdbc.DERBY_DRIVER,
    )
    jdbc.create_from(spark.createDataFrame([], "sensor_id string, window_end_sec long, cnt long, avg_temp string"), target)

    def upsert(results: DataFrame, batch_id: int) -> None:
        last = results.groupBy("sensor_id", "window_end_sec").agg(F.max_by(F.struct("cnt", "avg_temp"), "seq").alias("r"))
        rows = last.select("sensor_id", "window_end_sec", "r.cnt", F.col("r.avg_temp").cast("string").alias("avg_temp"))
        jdbc.merge_batch(rows, target, batch_id, update_columns=["cnt", "avg_temp"])

    _event_windows(spark, data_dir, out, 10, 3, 60, wait_sec, upsert)
    back = jdbc.read_table(spark, target)
    return back.select(
        "sensor_id", epoch_time("window_end_sec").alias("window_end"), "cnt", F.col("avg_temp").cast("double").alias("avg_temp")
    )


def trailing_count_avg(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preceding: int = 2,
    delay_sec: int = 1,
    wait_sec: int = DEFAULT_WAIT_SEC,
) -> DataFrame:
    """Count and mean over each reading and the two before it, released in event-time order.

    A reading is released once the watermark, ``delay_sec`` behind the largest event time,
    has passed it. Readings that arrive behind the watermark go to the folder ``late``.
    """
    use_utc(spark)
    out = _out(spark, "trailing", out_dir)
    job = trailing_rows(preceding, delay_sec)
    results, _ = run_in_order(_feed_stream(spark, data_dir), out, job, wait_sec * 1_000_000, prepare=_parsed)
    return results.select("msg_id", "sensor_id", epoch_time("ts_sec").alias("ts"), "cnt", "avg_temp")


def avg_temp_retract_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running mean temperature per sensor, streamed as a retract change log."""
    rule = KeyedRule(
        lambda rows, chunk: changelog.running_sums(rows, "sensor_id", list(ARRIVAL_ORDER), chunk, rows=F.col("rows")),
        lambda rows: changelog.avg_change_rows(rows, "sensor_id", "msg_id"),
        {"temp": "running_sum", "rows": "running_rows"},
    )
    changes = run_keyed(
        _feed_stream(spark, data_dir), "sensor_id", _out(spark, "avg_changes", out_dir), rule,
        prepare=lambda lines: _parsed(lines).withColumn("rows", F.lit(1).cast("long")),
    )
    return changes.select("sensor_id", "msg_id", "is_add", "avg_temp")


def top2_temp_retract_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running top two temperatures per sensor, streamed as a retract change log."""
    rule = KeyedRule(
        lambda rows, chunk: changelog.running_top2(rows, "sensor_id", list(ARRIVAL_ORDER), chunk, second=F.col("second")),
        lambda rows: changelog.top2_change_rows(rows, "sensor_id", "msg_id"),
        {"temp": "top1", "second": "top2"},
    )
    changes = run_keyed(
        _feed_stream(spark, data_dir), "sensor_id", _out(spark, "top2_changes", out_dir), rule,
        prepare=lambda lines: alerts.usable(_parsed(lines), "sensor_id", "temp").withColumn("second", F.lit(None).cast("double")),
    )
    return changes.select("sensor_id", "msg_id", "is_add", "rank", "temp")
