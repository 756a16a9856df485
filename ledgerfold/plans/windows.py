"""Window jobs: arrival windows, event-time windows, per-window documents and history, and capped grants."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.functions.times import DEFAULT_WINDOW_MS
from ledgerfold.operators import attributes as A
from ledgerfold.operators import fold as L
from ledgerfold.operators import history as H
from ledgerfold.operators import windows as W
from ledgerfold.plans import common
from ledgerfold.session import run_dir
from ledgerfold.sources import tables


def window_groups(spark: SparkSession, base_dir: str, size: str = W.DEFAULT_SIZE) -> DataFrame:
    """Each receivable's arrivals per 15-second processing-time window, duplicates counted."""
    events, _ = common.parsed_messages(spark, base_dir)
    return W.window_groups(events, size)


def explode_window_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window groups turned back into one row per event."""
    return W.explode_window_events(window_groups(spark, base_dir))


def event_time_windows(spark: SparkSession, base_dir: str, size: str = "5 minutes") -> DataFrame:
    """Events per receivable in tumbling windows of the payload's event time, with no lateness limit."""
    events, _ = common.parsed_messages(spark, base_dir)
    return W.event_time_windows(events, size)


def customer_window_rollup(spark: SparkSession, base_dir: str, size: str = W.DEFAULT_SIZE) -> DataFrame:
    """Receivables opened per customer and event-time window, with the sum and mean of their amounts."""
    events, _ = common.parsed_messages(spark, base_dir, extra=("codigo_cliente",))
    return W.customer_window_rollup(events, size)


def arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival lag behind event time per topic and hour, the basis for a lateness limit."""
    events, _ = common.parsed_messages(spark, base_dir, keep=["topic"])
    return W.arrival_lag(events)


def daily_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cancellations and negotiations per day of event time, with their amounts."""
    return W.daily_movements(common.items(spark, base_dir))


def window_documents(spark: SparkSession, base_dir: str, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """One document per receivable and window, as of the window's end, with id ``<receivable>_<window end>``.

    Writes the per-window document table and returns it.
    """
    events = common.parsed_once(spark, base_dir, "window_documents")
    states = W.states_at_window_end(common.current_history(spark, base_dir), events, window_ms)
    docs = states.select(
        F.concat_ws("_", F.col("id_recebivel"), F.col("window_end_ms").cast("string")).alias("doc_id"),
        "id_recebivel", F.col("window_start_ms").alias("window_start"), F.col("window_end_ms").alias("window_end"),
        "valor_original",
        (F.coalesce(F.col("valor_original"), F.lit(0.0)) - F.col("d_cancelled") - F.col("d_negotiated"))
        .alias("valor_disponivel"),
        F.col("d_cancelled").alias("valor_total_cancelado"), F.col("d_negotiated").alias("valor_total_negociado"),
        F.col("d_events").cast("int").alias("quantidade_eventos"),
        F.col("d_cancellations").cast("int").alias("quantidade_cancelamentos"),
        F.col("d_negotiations").cast("int").alias("quantidade_negociacoes"))
    out = run_dir(spark, "window_documents")
    common.write_table(docs, f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def refold(spark: SparkSession, base_dir: str, from_ts: dt.datetime, to_ts: dt.datetime) -> DataFrame:
    """Documents of exactly the receivables with arrivals in [from_ts, to_ts), from their full history then.

    The batch's distinct ids prune history and earlier messages: before anything is folded if they are few, else after.
    """
    events = common.parsed_once(spark, base_dir, "refold_touched")
    upto = events.filter(F.col("arrival_ts") < F.lit(to_ts))
    touched = upto.filter(F.col("arrival_ts") >= F.lit(from_ts)).select("id_recebivel").distinct()
    chosen = common.Receivables(touched, touched.count())
    items = H.upsert_history(chosen.inputs(common.current_history(spark, base_dir)), chosen.inputs(upto))
    return chosen.results(L.fold_lifecycle(items))


def refold_touched(spark: SparkSession, base_dir: str, from_ts: dt.datetime | None = None,
                   to_ts: dt.datetime | None = None) -> DataFrame:
    """Refold the receivables touched by one micro-batch of arrivals. Defaults to the last day of arrivals."""
    if to_ts is None or from_ts is None:
        last = tables.messages(spark, base_dir).agg(F.max("arrival_ts").alias("t")).collect()[0]["t"]
        last = last or dt.datetime(1970, 1, 1)
        to_ts = to_ts or last + dt.timedelta(microseconds=1)
        from_ts = from_ts or to_ts - dt.timedelta(days=1)
    return refold(spark, base_dir, from_ts, to_ts).select(
        "id_recebivel", "valor_original", "valor_disponivel", "valor_total_cancelado", "valor_total_negociado",
        "quantidade_eventos", "quantidade_cancelamentos", "quantidade_negociacoes", "window_start", "window_end")


def item_versions(current_items: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of every history item with the arrival interval in which it is the current one.

    A version is current from its own arrival (stored items: always) until the next input of the same item.
    Only the last input of an item in each arrival window is kept, since states are read at window ends.
    """
    inputs = W.last_per_item_window(W.ordered_inputs(current_items, events))
    by_item = Window.partitionBy("id_recebivel", "tipo_evento", "child_id").orderBy("ord")
    nxt = F.lead("ord").over(by_item)
    return inputs.select(
        "*", F.when(F.col("msg_seq").isNotNull(), F.col("ord_ts")).alias("valid_from"),
        F.when(nxt.isNotNull(), F.when(nxt["src"] == 1, nxt["ts"]).otherwise(F.lit(None).cast("timestamp")))
        .alias("valid_to"),
        nxt.isNotNull().alias("superseded"))


_SPREAD = 64  # tasks over which the windows of one receivable are spread, at most


def with_history(groups: DataFrame, versions: DataFrame, entry: Column, result: Callable[[Column], Column]) -> DataFrame:
    """``groups`` with ``history``: for each window, the items current at its end as ``result(entry)``, in entry order.

    A version counts once it has arrived before the window's end (stored items always have) and until an input
    of the same item arrives before that end; a stored version replaced by a later stored write never counts.

    A receivable's versions are collected and sorted once. Its windows pick theirs from that list, so pairs of window
    and item exist only in the output, and copies of the list go to several tasks when there are many windows.
    """
    until = F.when(F.col("superseded"), F.col("valid_to"))
    version = F.struct(entry.alias("entry"), F.col("valid_from").alias("since"), until.alias("until"))
    lists = versions.filter(~F.col("superseded") | F.col("valid_to").isNotNull()).groupBy("id_recebivel").agg(
        F.array_sort(F.collect_list(version)).alias("_versions"))
    lists = lists.select("id_recebivel", F.transform("_versions", lambda v: F.struct(
        result(v["entry"]).alias("item"), v["since"].alias("since"), v["until"].alias("until"))).alias("_versions"))
    groups = groups.withColumn("_part", F.pmod(F.xxhash64("window_start"), F.lit(_SPREAD)))
    placed = lists.join(groups.select("id_recebivel", "_part").distinct(), "id_recebivel")
    end = F.col("window_end")
    current = F.filter("_versions", lambda v: (v["since"].isNull() | (v["since"] < end))
                       & (v["until"].isNull() | (v["until"] >= end)))
    found = groups.join(placed, ["id_recebivel", "_part"], "left").withColumn(
        "history", F.transform(current, lambda v: v["item"]))
    none = F.array().cast(found.schema["history"].dataType)
    return found.withColumn("history", F.coalesce("history", none)).drop("_part", "_versions")


def attach_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each window group with the full history of its receivable as of the window's end.

    The output holds every item for every window, so its size is windows times items per receivable.
    """
    events = common.parsed_once(spark, base_dir, "attach_history")
    versions = item_versions(common.current_history(spark, base_dir), events)
    entry = F.struct("tipo_evento", "child_id", "id_pagamento", "valor_original", "valor_cancelado",
                     "valor_negociado")
    return with_history(W.window_counts(events), versions, entry, lambda item: item).select(
        "id_recebivel", "window_start", "window_end", "event_count", F.size("history").alias("history_size"), "history")


def enrich_generic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each window group with its raw messages and its stored items as attribute maps.

    ``total_event_count`` adds the window's count and the stored items by definition, so events of the window
    that are already stored count twice.
    """
    parsed, _ = common.parsed_messages(spark, base_dir, keep=["value"])
    path = f"{run_dir(spark, 'enrich_generic')}/events"
    common.write_table(parsed, path)
    events = spark.read.parquet(path)
    entry = F.struct(F.col("arrival_ts").alias("_t"), F.col("msg_seq").alias("_s"), F.col("value").alias("v"))
    groups = events.groupBy("id_recebivel", F.window("arrival_ts", W.DEFAULT_SIZE).alias("_w")).agg(
        F.count(F.lit(1)).alias("event_count"), F.collect_list(entry).alias("_raw")).select(
        "id_recebivel", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "event_count", F.transform(F.array_sort("_raw"), lambda x: x["v"]).alias("current_events"))
    versions = item_versions(common.current_history(spark, base_dir), events.drop("value"))
    sort_key = H.item_sort_key(F.col("tipo_evento"), F.col("child_id"))
    item = F.map_concat(H.sparse_attributes(["tipo_evento", *H.ITEM_FIELDS]),
                        F.create_map(F.lit("sort_key"), sort_key))
    entry = F.struct(sort_key.alias("k"), F.map_entries(item).alias("m"))
    out = with_history(groups, versions, entry, lambda x: F.map_from_entries(x["m"]))
    return out.select("id_recebivel", "window_start", "event_count", "current_events",
                      F.col("history").alias("historical"),
                      (F.col("event_count") + F.size("history")).cast("long").alias("total_event_count"))


def generic_path_aggregation(spark: SparkSession, base_dir: str, id_path: str = "$.id_recebivel",
                             sort_path: str = "$.tipo_evento", size: str = W.DEFAULT_SIZE) -> DataFrame:
    """Key extraction, windowing, history and enrichment driven only by two paths and a window size.

    Writes one document per key and window, the generic history table of (key, sort key) pairs, and the
    messages without a key at ``id_path`` as rejects.
    """
    messages = tables.messages(spark, base_dir)
    out = run_dir(spark, "generic_path_aggregation")
    common.write_table(A.extract_keys(messages, id_path, sort_path), f"{out}/keyed")
    keyed = spark.read.parquet(f"{out}/keyed")
    common.write_table(A.without_key(messages, id_path).select("msg_seq", "topic", "value", "arrival_ts"), f"{out}/rejects")
    entry = F.struct(F.col("arrival_ts").alias("_t"), F.col("msg_seq").alias("_s"), F.col("raw").alias("v"))
    groups = keyed.groupBy("key", F.window("arrival_ts", size).alias("_w")).agg(
        F.count(F.lit(1)).alias("event_count"), F.collect_list(entry).alias("_raw")).select(
        "key", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "event_count",
        F.transform(F.array_sort("_raw"), lambda x: x["v"]).alias("current_events"))
    pairs = keyed.groupBy("key", "sort_key").agg(F.min("arrival_ts").alias("first_arrival"),
                                                 F.min_by("raw", F.struct("arrival_ts", "msg_seq")).alias("raw"))
    common.write_table(pairs, f"{out}/history")
    first_window = F.window("first_arrival", size).start
    new_pairs = spark.read.parquet(f"{out}/history").groupBy("key", first_window.alias("window_start")).agg(
        F.count(F.lit(1)).alias("_new"))
    running = Window.partitionBy("key").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    docs = groups.join(new_pairs, ["key", "window_start"], "left").select(
        F.concat_ws("_", F.col("key"), F.unix_millis("window_end").cast("string")).alias("doc_id"),
        "key", "window_start", "window_end", "event_count", "current_events",
        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running).cast("long").alias("stored_items"))
    docs = docs.withColumn("total_event_count", F.col("event_count") + F.col("stored_items"))
    common.write_table(docs, f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def chunked_running_sums(df: DataFrame, key: str, order: list[str], chunk: Column,
                         sums: dict[str, str]) -> DataFrame:
    """Inclusive running sums per ``key`` in ``order``, robust to one key holding most rows.

    ``sums`` maps each new column to the column it adds up.

    Rows are cut into contiguous chunks (``chunk`` must grow with ``order``): chunk totals are summed per key
    over a table with one row per chunk, and the running sum inside each chunk runs per (key, chunk), so no
    task has to sort a whole hot key.
    """
    staged = df.withColumn("_chunk", chunk)
    totals = staged.groupBy(key, "_chunk").agg(*[F.sum(v).alias(f"_total_{out}") for out, v in sums.items()])
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_chunk", *[F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0))
                                             .alias(f"_offset_{out}") for out in sums])
    inside = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = staged.join(offsets, [key, "_chunk"])
    return joined.withColumns({out: F.col(f"_offset_{out}") + F.sum(v).over(inside) for out, v in sums.items()}).drop(
        "_chunk", *[f"_offset_{out}" for out in sums])


def chunked_running_sum(df: DataFrame, key: str, order: list[str], chunk: Column, value: str,
                        out: str) -> DataFrame:
    """Inclusive running sum of one column; see ``chunked_running_sums``."""
    return chunked_running_sums(df, key, order, chunk, {out: value})


# Balances are summed as decimals, so that movements which settle a receivable exactly leave exactly zero.
# Amounts too large for this type are summed beside them as doubles, and balances they touch are doubles.
_EXACT = "decimal(28,12)"


def _exact(amount: Column) -> Column:
    return amount.try_cast(_EXACT)


def _beyond_exact(amount: Column) -> Column:
    """The amount if the exact type can't hold it, else 0."""
    return F.when(_exact(amount).isNull() & amount.isNotNull(), amount).otherwise(F.lit(0.0))


def _difference(a: str, b: str) -> Column:
    """``a`` minus ``b`` as a double: exact unless one of them has a part beyond the exact type."""
    wide = (F.col(a).cast("double") + F.col(f"{a}_wide")) - (F.col(b).cast("double") + F.col(f"{b}_wide"))
    narrow = (F.col(f"{a}_wide") == 0) & (F.col(f"{b}_wide") == 0)
    return F.when(narrow, (F.col(a) - F.col(b)).cast("double")).otherwise(wide)


def _amount_columns(name: str, amount: Column) -> dict[str, Column]:
    """An amount as two columns that can be summed: its exact value, and what the exact type can't hold."""
    return {name: F.coalesce(_exact(amount), F.lit(0)).cast(_EXACT), f"{name}_wide": _beyond_exact(amount)}


def allocate_capped(spark: SparkSession, base_dir: str, chunk_seconds: int = 3600) -> DataFrame:
    """Grant each movement the lesser of its request and what remains of the original, in arrival order.

    Cancellations and negotiations draw on one balance; requests on a receivable without a positive original,
    or after it is exhausted, get no grant.
    """
    items = common.stored_items(spark, base_dir, "allocate_capped")
    original = L.header_fields(items).filter(F.col("valor_original") > 0).withColumns(
        _amount_columns("_orig", F.col("valor_original"))).select("id_recebivel", "_orig", "_orig_wide")
    tipo = F.col("tipo_evento")
    amount = F.when(tipo == "cancelado", F.col("valor_cancelado")).otherwise(F.col("valor_negociado"))
    requests = items.filter(tipo.isin("cancelado", "negociado")).withColumn("requested", amount).filter(
        F.col("requested") >= 0).withColumns(_amount_columns("_req", F.col("requested")))
    requests = requests.join(original, "id_recebivel")
    order_cols = ["_o1", "_o2", "_o3", "_o4", "tipo_evento", "child_id"]
    requests = requests.select("*", F.col("ord.src").alias("_o1"), F.col("ord.ts").alias("_o2"),
                               F.col("ord.tie").alias("_o3"), F.col("ord.tie2").alias("_o4"))
    chunk = F.col("_o1") * F.lit(10 ** 12) + F.floor(F.unix_seconds("_o2") / F.lit(chunk_seconds))
    cum = chunked_running_sums(requests, "id_recebivel", order_cols, chunk, {"_cum": "_req", "_cum_wide": "_req_wide"})
    # What all requests up to the one before this had asked for.
    cum = cum.withColumns({"_before": F.col("_cum") - F.col("_req"),
                           "_before_wide": F.col("_cum_wide") - F.col("_req_wide")})
    left = _difference("_orig", "_cum")
    granted = F.least(F.col("requested"), F.greatest(_difference("_orig", "_before"), F.lit(0.0)))
    return cum.select("id_recebivel", "tipo_evento", "child_id", "requested", granted.alias("granted"),
                      F.greatest(left, F.lit(0.0)).alias("remaining_after")).filter(F.col("granted") > 0)


_TIMELINE_ORDER = ["_o1", "_o2", "_o3", "_o4", "tipo_evento", "child_id"]


def _timeline_chunk(chunk_seconds: int) -> Column:
    return F.col("_o1") * F.lit(10 ** 12) + F.floor(F.unix_seconds("_o2") / F.lit(chunk_seconds))


def _timeline(spark: SparkSession, base_dir: str, chunk_seconds: int, job: str = "balance_timeline") -> DataFrame:
    items = common.stored_items(spark, base_dir, job)
    original = L.header_fields(items).withColumns(_amount_columns("_orig", F.col("valor_original"))).select(
        "id_recebivel", "_orig", "_orig_wide")
    tipo = F.col("tipo_evento")
    moves = items.filter(tipo.isin("cancelado", "negociado")).select(
        "id_recebivel", "tipo_evento", "child_id", "ord_ts", F.col("ord.src").alias("_o1"),
        F.col("ord.ts").alias("_o2"), F.col("ord.tie").alias("_o3"), F.col("ord.tie2").alias("_o4"),
        F.coalesce(F.when(tipo == "cancelado", F.col("valor_cancelado")).otherwise(F.col("valor_negociado")),
                   F.lit(0.0)).alias("amount")).withColumns(_amount_columns("_part", F.col("amount")))
    cum = chunked_running_sums(moves, "id_recebivel", _TIMELINE_ORDER, _timeline_chunk(chunk_seconds),
                               {"_moved": "_part", "_moved_wide": "_part_wide"})
    return cum.join(original, "id_recebivel", "left").withColumn("available_after", _difference("_orig", "_moved"))


def balance_timeline(spark: SparkSession, base_dir: str, chunk_seconds: int = 3600) -> DataFrame:
    """Per receivable, the available balance after each cancellation or negotiation, in item order.

    A statement view of the lifecycle: every movement with the balance it leaves, so a receivable's path below
    zero can be read off directly. The running sum is chunked by time, so a hot receivable is spread out.
    """
    return _timeline(spark, base_dir, chunk_seconds).select(
        "id_recebivel", "tipo_evento", "child_id", "ord_ts", "amount", "available_after")


def chunked_previous(df: DataFrame, key: str, order: list[str], chunk: Column, value: str, out: str) -> DataFrame:
    """``value`` of the previous row per ``key`` in ``order`` (null for the first), robust to a hot key.

    Inside a chunk it is a plain ``lag`` per (key, chunk); the first row of a chunk takes the last value of the
    nearest earlier chunk, found on a table with one row per chunk.
    """
    staged = df.withColumn("_chunk", chunk)
    last_of_chunk = staged.groupBy(key, "_chunk").agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_last"))
    carried = last_of_chunk.select(
        key, "_chunk", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_carried"))
    inside = Window.partitionBy(key, "_chunk").orderBy(*order)
    return staged.join(carried, [key, "_chunk"]).withColumn(
        out, F.when(F.row_number().over(inside) == 1, F.col("_carried")).otherwise(F.lag(value).over(inside))
    ).drop("_chunk", "_carried")


def overdraft_episodes(spark: SparkSession, base_dir: str, chunk_seconds: int = 3600) -> DataFrame:
    """Per receivable, each run of movements that kept its balance below zero.

    ``started_at`` is the item time of the movement that took the balance below zero, ``recovered_at`` that of
    the first later movement leaving it at zero or above (null while still overdrawn), and ``lowest`` the lowest
    balance in between. Built on ``balance_timeline`` with chunked running sums, so a hot receivable is spread.
    """
    path = f"{run_dir(spark, 'overdraft_episodes')}/timeline"
    common.write_table(_timeline(spark, base_dir, chunk_seconds, "overdraft_episodes"), path)
    timeline = spark.read.parquet(path)
    order = _TIMELINE_ORDER
    chunk = _timeline_chunk(chunk_seconds)
    flagged = timeline.withColumn("_neg", (F.col("available_after") < 0).cast("int"))
    with_prev = chunked_previous(flagged, "id_recebivel", order, chunk, "_neg", "_prev_neg")
    starts = with_prev.withColumn(
        "_start", ((F.col("_neg") == 1) & (F.coalesce(F.col("_prev_neg"), F.lit(0)) == 0)).cast("double"))
    numbered = chunked_running_sum(starts, "id_recebivel", order, chunk, "_start", "_episode")
    relevant = numbered.filter((F.col("_neg") == 1) | (F.col("_prev_neg") == 1))
    position = F.struct(*[F.col(c) for c in order])
    return relevant.groupBy("id_recebivel", F.col("_episode").cast("long").alias("episode")).agg(
        F.min_by("ord_ts", F.when(F.col("_neg") == 1, position)).alias("started_at"),
        F.min_by("ord_ts", F.when(F.col("_neg") == 0, position)).alias("recovered_at"),
        F.min(F.when(F.col("_neg") == 1, F.col("available_after"))).alias("lowest"),
        F.count_if(F.col("_neg") == 1).alias("movements"))
