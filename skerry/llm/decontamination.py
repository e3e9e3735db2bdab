"""Finding benchmark items in a corpus, also with other numbers, names or units.

Both sides become templates (:mod:`.templates`), and their windows are joined by hash. A first pass
only asks which documents share any window with the benchmark. For those few, the matches at one
offset from one item form an *alignment*, whose slots are then checked: in a re-parameterised
question, a value that recurs is replaced the same way each time, and different people stay
different. Everything runs in built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skerry.llm.templates import NAME, build_template, extract_tokens
from skerry.plans.joins import broadcast_if_small, lookup
from skerry.plans.scratch import StoredTable, store

WINDOW = 8
"""Tokens per window. A shorter item is too little evidence and matches nothing."""

MIN_TOKENS = 13
"""How many of an item's tokens must be found, unless all of them are."""

_SEPARATOR = "\t"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """``(doc_id, contaminated, item_ids, coverage, reparameterised)`` for every row.

    ``benchmark`` has ``item_id`` and ``text``. A document holds an item if matching windows cover
    ``min_tokens`` of its tokens and at least half of those are unchanged. Case and punctuation do
    not matter. A window counts if it is copied word for word, or if its alignment has no slot
    conflict or fewer conflicts than faithful repeats. ``coverage`` is the largest share found of
    any held item, and ``reparameterised`` says that one of them is held only with changed slots.

    Null and empty texts, on either side, match nothing; with an empty benchmark every document is
    clean. Long texts are searched whole. All items that tie are listed. Repeated rows and null ids
    each keep their row and are judged by their own text.
    """
    leaks = store(_find_leaked_items(docs, benchmark, window, min_tokens))
    verdicts = leaks.frame.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    rows = docs.select("doc_id", _row_key(docs).alias("row_key"))
    return rows.join(
        broadcast_if_small(verdicts, leaks.size), "row_key", "left"
    ).select(
        "doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", F.array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`find_contamination` finds clean."""
    leaks = store(
        _find_leaked_items(docs, benchmark, window, min_tokens)
        .select("row_key")
        .distinct()
    )
    return _join_on_row_key(docs, leaks, "left_anti")


def _find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """``(row_key, item_id, coverage, reparameterised)`` for each item that a document holds."""
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = docs.select("doc_id", "text")
    index = store(_build_benchmark_index(benchmark, window))
    suspects = _select_keyed_text(
        _join_on_row_key(docs, _find_candidate_docs(docs, index, window), "left_semi")
    )
    probes = _explode_windows(suspects, window).select(
        "row_key", "hash", "template", "at", "words"
    )
    hits = lookup(probes, index.frame, ["hash", "template"], table_size=index.size)

    evidence = explode(_matched_token_count()).alias("token")
    item = ["row_key", "item_id", "spelling", "n_tokens"]
    position = col("token.position")
    is_same = col("token.old") == col("token.new")
    return (
        _aggregate_alignments(hits, item)
        .select(*item, evidence)
        .groupBy(item)
        .agg(
            size(collect_set(position)).alias("found"),
            size(collect_set(when(is_same, position))).alias("unchanged"),
        )
        .filter(col("found") >= least("n_tokens", lit(min_tokens)))
        .filter(2 * col("unchanged") >= col("found"))
        .withColumn("coverage", col("found") / col("n_tokens"))
        .withColumn("is_verbatim", col("unchanged") == col("found"))
        .groupBy("row_key", "item_id")
        .agg(F.max(struct("coverage", "is_verbatim")).alias("best"))
        .withColumn("reparameterised", ~col("best.is_verbatim"))
        .select("row_key", "item_id", "best.coverage", "reparameterised")
    )


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """The windows of every item as written and, since case marks the names, all in lower case."""
    spellings = explode(F.array("text", lower("text"))).alias("text")
    items = benchmark.select("item_id", spellings).distinct()
    windows = _explode_windows(items.withColumn("spelling", xxhash64("text")), window)
    return windows.withColumnsRenamed({"at": "item_at", "words": "item_words"})


def _find_candidate_docs(
    docs: DataFrame, index: StoredTable, window: int
) -> StoredTable:
    hashes = store(index.frame.select("hash").distinct())
    windows = _explode_windows(_select_keyed_text(docs), window).select(
        "row_key", "hash"
    )
    hits = lookup(windows, hashes.frame, "hash", table_size=hashes.size)
    return store(hits.select("row_key").distinct())


def _explode_windows(texts: DataFrame, window: int) -> DataFrame:
    """In place of ``text``, a row ``(n_tokens, at, hash, template, words)`` for each window."""
    kept = [name for name in texts.columns if name != "text"]
    at = col("at")
    last = size("template") - window

    def joined(array: str) -> Column:
        return array_join(F.slice(array, at + 1, window), _SEPARATOR).alias(array)

    return (
        texts.select(*kept, extract_tokens(col("text")).alias("tokens"))
        .withColumn("words", transform("tokens", lower))
        .withColumn("template", build_template("tokens", "words"))
        .withColumn("at", explode(when(last >= 0, sequence(lit(0), last))))
        .select(
            *kept,
            size("template").alias("n_tokens"),
            "at",
            xxhash64(*(get("template", at + step) for step in range(window))).alias(
                "hash"
            ),
            joined("template"),
            joined("words"),
        )
    )


def _aggregate_alignments(hits: DataFrame, item: list[str]) -> DataFrame:
    """Each alignment's ``tokens``, at most the item's, and those in ``verbatim`` windows."""
    aligned = arrays_zip(
        F.split("template", _SEPARATOR).alias("slot"),
        F.split("item_words", _SEPARATOR).alias("old"),
        F.split("words", _SEPARATOR).alias("new"),
    )
    position = col("item_at") + col("step")
    old = col("pair.old")
    new = col("pair.new")
    # At either end of an item, a capitalised word of the document may have joined a name.
    has_joined = ((position == 0) & new.endswith(concat(lit(" "), old))) | (
        (position == col("n_tokens") - 1) & new.startswith(concat(old, lit(" ")))
    )
    token = col("pair").withField("position", position)
    token = token.withField("new", when(has_joined, old).otherwise(new))
    return (
        hits.select("*", posexplode(aligned).alias("step", "pair"))
        .groupBy(*item, col("at") - col("item_at"))
        .agg(
            collect_set(token).alias("tokens"),
            collect_set(when(col("words") == col("item_words"), token)).alias(
                "verbatim"
            ),
        )
    )


def _matched_token_count() -> Column:
    """All tokens of an alignment whose slots are consistent, and else only the verbatim ones."""

    def n_distinct(tokens: Column, *fields: str) -> Column:
        values = transform(
            tokens, lambda token: F.array(*(token[name] for name in fields))
        )
        return size(array_distinct(values))

    slots = F.filter("tokens", lambda token: token["slot"] != token["old"])
    names = F.filter("tokens", lambda token: token["slot"] == NAME)
    faithful = size(slots) - n_distinct(slots, "old", "new")
    split = n_distinct(slots, "old", "new") - n_distinct(slots, "old")
    merged = n_distinct(names, "old", "new") - n_distinct(names, "new")
    is_consistent = split + merged < greatest(faithful, lit(1))
    return when(is_consistent, col("tokens")).otherwise(col("verbatim"))


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart even where ids are null or repeated, and is not shared by mere copies."""
    return xxhash64(docs["doc_id"], docs["text"])


def _select_keyed_text(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key(docs).alias("row_key"), "text")


def _join_on_row_key(docs: DataFrame, keys: StoredTable, how: str) -> DataFrame:
    table = broadcast_if_small(keys.frame, keys.size)
    return docs.join(table, _row_key(docs) == table["row_key"], how)
