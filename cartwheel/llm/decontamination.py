"""Benchmark decontamination that sees through changed numbers and names.

A question can leak with its numbers, names or units replaced. Texts are therefore brought to
a template first: each number, name and unit becomes a typed placeholder. Windows of template
words are joined by hash between documents and benchmark items, and a match counts only if
the replacements are consistent: every value of the item stands for one value throughout an
occurrence. Everything is built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import broadcast_if_small, scan
from cartwheel.session import materialized

#: Template words in a window, and the share of an item's windows that marks a leak.
WINDOW = 8
MIN_SHARE = 0.3
#: Words in a row that mark a leak whatever share of the item they are.
RUN = 50
#: Words that an item needs to be looked for. Shorter ones ("Yes") stand in many clean texts.
MIN_WORDS = 5
#: Ordinary words that a window with changed values needs to tell anything.
MIN_PLAIN = 2
#: Texts with a word in lower case, per text that opens a sentence with it, under which it is rare.
RARE = 0.05
KEYS = ["doc_id", "text_hash", "item_id"]

#: Units of measure that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s sec secs min mins h hr hrs second seconds minute minutes hour hours day days week weeks "
    "month months year years meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches gram grams "
    "kilogram kilograms pound pounds ounce ounces liter liters litre litres dollar dollars cent cents euro euros percent degrees kmh mph"
).split()

#: A capitalised word within a sentence is taken for a name and gets a mark in front.
_NAME = r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})"
_MARK = "\u0001"
#: One that opens a sentence gets another mark, as it may be an ordinary word.
_OPENING = r"(?<![\p{L}\p{N}\x01])(?=\p{Lu}\p{Ll})"
_OPENER = "\u0002"
_WORD = r"[\x01\x02]?\p{L}+|\p{N}+(?:[.,]\p{N}+)*"


def template_words(text: Column) -> Column:
    """The words of a text in lower case, names and sentence openers marked; null counts as empty."""
    marked = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), _NAME, _MARK), _OPENING, _OPENER)
    return F.regexp_extract_all(F.lower(marked), F.lit(_WORD), F.lit(0))


def ordinary_openers(docs: DataFrame, benchmark: DataFrame) -> list[str]:
    """Words that open sentences of the benchmark and are no names, with their mark.

    These are seen in lower case in at least as many texts as capitalised within a sentence,
    and not just rarely. All other openers are taken for names, in items and documents alike.
    """
    words = benchmark.select(F.explode_outer(template_words(F.col("text"))).alias("word")).distinct()
    openers = [r.word[1:] for r in words.filter(F.col("word").startswith(_OPENER)).collect()]
    forms = [mark + w for w in openers for mark in ("", _MARK, _OPENER)]
    texts = docs.select(F.col("text").cast("string")).unionByName(benchmark.select("text")).select(template_words(F.col("text")).alias("words"))
    known = F.array_distinct(F.filter("words", lambda w: w.isin(forms)))
    seen = {r.word: r["count"] for r in texts.select(F.explode_outer(known).alias("word")).groupBy("word").count().collect()}
    return [_OPENER + w for w in openers if seen.get(w, 0) >= max(1, seen.get(_MARK + w, 0), RARE * seen.get(_OPENER + w, 0))]


def _bare(word: Column) -> Column:
    return F.when(word < "0", F.substring(word, 2, 1 << 30)).otherwise(word)


def _kind(words: Column, word: Column, place: Column, ordinary: list[str]) -> Column:
    """Type of the placeholder that stands for a word, or null for an ordinary word."""
    unit = word.isin(UNITS) & F.coalesce(F.get(words, place - 1).rlike(r"^\p{N}"), F.lit(False))
    return F.when(word < "a", F.when(word >= "0", "number").when(~word.isin(ordinary), "name")).when(unit, "unit")


def template_codes(words: Column, ordinary: list[str]) -> Column:
    """A hash per word of its template form."""
    return F.transform(words, lambda w, i: F.xxhash64(F.coalesce(F.concat(F.lit(_MARK), _kind(words, w, i, ordinary)), _bare(w))))


def windows_of(codes: Column, make, window: int = WINDOW) -> Column:
    """``make(hash, place)`` for every window of ``window`` codes; a shorter sequence gives none."""
    places = F.sequence(F.lit(0), F.size(codes) - window)
    hashed = lambda i: F.xxhash64(*(F.get(codes, i + n) for n in range(window)))
    return F.when(F.size(codes) >= window, F.transform(places, lambda i: make(hashed(i), i)))


def _slotted(df: DataFrame, keys: list[str], window: int, ordinary: list[str]) -> DataFrame:
    """One row per window: its hash, its place, and the values in its placeholders."""
    words = df.select(*keys, template_words(F.col("text")).alias("words"))
    slots = F.transform("words", lambda w, i: F.when(_kind(F.col("words"), w, i, ordinary).isNotNull(), _bare(w)))
    rows = words.select(*keys, template_codes(F.col("words"), ordinary).alias("codes"), slots.alias("slots"))
    row = lambda code, i: F.struct(code.alias("hash"), i.alias("place"), F.array(*(F.get("slots", i + n) for n in range(window))).alias("slots"))
    return rows.select(*keys, F.explode_outer(windows_of(F.col("codes"), row, window)).alias("w")).select(*keys, "w.hash", "w.place", "w.slots")


def unchecked(benchmark: DataFrame) -> DataFrame:
    """Benchmark items too short to be looked for."""
    return benchmark.filter(F.size(template_words(F.col("text"))) < MIN_WORDS)


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """Benchmark items found in documents.

    Returns doc_id, text_hash (which tells rows with the same or no key apart), item_id,
    n_windows (distinct windows of the item in its fullest consistent occurrence), share (of the item's
    windows) and reparameterised (values differ). Items shorter than a window are compared
    as windows of their own length, those under ``MIN_WORDS`` words not at all (see ``unchecked``). A run of ``RUN`` words counts below ``min_share``, too. Null or empty texts leak nothing.
    """
    items = benchmark.filter("text is not null").select("item_id", "text").distinct()
    sized = items.withColumn("size", F.least(F.size(template_words(F.col("text"))), F.lit(window)))
    ordinary = ordinary_openers(docs, items)
    found = None
    for row in sized.filter(F.col("size") >= MIN_WORDS).select("size").distinct().orderBy("size").collect():
        part = _leaks(docs, sized.filter(F.col("size") == row["size"]), row["size"], min_share, ordinary)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else _leaks(docs, sized.limit(0), window, min_share, ordinary)


def _leaks(docs: DataFrame, items: DataFrame, window: int, min_share: float, ordinary: list[str]) -> DataFrame:
    known = _slotted(items, ["item_id"], window, ordinary)
    hashes = known.select("hash").distinct()
    # All windows of all documents meet the items' hashes; only documents with a hit go on.
    # The outer explode matters: for a plain one Spark adds a filter on the array's size and
    # pushes it below the projections, which nests the steps above into one another.
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_hash"))
    codes = rows.select("doc_id", "text_hash", template_words(F.col("text")).alias("words"))
    codes = codes.select("doc_id", "text_hash", template_codes(F.col("words"), ordinary).alias("codes"))
    windows = codes.select("doc_id", "text_hash", F.explode_outer(windows_of(F.col("codes"), lambda code, i: code, window)).alias("hash"))
    hit = materialized(windows.join(broadcast_if_small(hashes), "hash", "left_semi").select("doc_id", "text_hash").distinct(), "benchmark-hits")
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    suspects = rows.join(broadcast_if_small(hit.toDF("hit_id", "hit_hash")), same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    theirs = _slotted(suspects, ["doc_id", "text_hash"], window, ordinary).withColumnsRenamed({"slots": "values", "place": "doc_place"})
    totals = known.groupBy("item_id").agg(F.countDistinct("hash").alias("total"), (F.max("place") + window).alias("length"))
    matched = theirs.join(broadcast_if_small(known.join(broadcast_if_small(totals), "item_id")), "hash")
    matched = matched.withColumn("words", F.arrays_zip("slots", "values")).withColumn("pairs", F.filter("words", lambda p: p["slots"].isNotNull()))
    matched = matched.select(*KEYS, "total", "length", "hash", "place", (F.col("doc_place") - F.col("place")).alias("start"), "words", "pairs")
    # placeholders alone fit any table of numbers, so such windows tell only with the item's own values
    telling = (window - F.size("pairs") >= MIN_PLAIN) | ~F.exists("pairs", lambda p: p["slots"] != p["values"])
    matched = materialized(matched.withColumn("telling", telling), "benchmark-windows")
    return _best(_by_share(matched, min_share).unionByName(_by_run(matched, window)))


def _by_share(matched: DataFrame, min_share: float) -> DataFrame:
    """Items of which an occurrence holds enough windows, with consistent values.

    Values are compared within an exact alignment, among alignments that start within an item's
    length (a copy with words put in or left out), and over the whole document (scattered
    parts). One consistent occurrence is enough, whatever else the document holds.
    """
    scope = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at"))
    near = F.col("start") / F.col("length")
    scopes = F.array(scope("aligned", F.col("start")), scope("near", F.floor(near)), scope("near, shifted", F.floor(near + 0.5)), scope("document", F.lit(0)))
    rows = matched.withColumn("scope", F.explode(scopes))
    entry = lambda slot, value, hashed: F.struct(slot.cast("string").alias("slot"), value.cast("string").alias("value"), hashed.cast("long").alias("hash"))
    none = F.lit(None)
    held = entry(none, none, F.when(F.col("telling") | (F.col("scope.kind") == "document"), F.col("hash")))
    entries = F.concat(F.array(held), F.transform("pairs", lambda p: entry(p["slots"], p["values"], none)))
    group = [*KEYS, "total", "scope"]
    # each value of the item must stand for one value in the occurrence
    swaps = rows.select(*group, F.explode(entries).alias("e")).groupBy(*group, "e.slot", "e.hash").agg(F.min("e.value").alias("low"), F.max("e.value").alias("high"))
    changed = F.max((F.col("low") != F.col("slot")) | (F.col("high") != F.col("slot")))
    found = swaps.groupBy(*group).agg(F.count("hash").alias("n_windows"), F.max(F.col("low") != F.col("high")).alias("clash"), changed.alias("changed"))
    found = found.withColumn("share", F.col("n_windows") / F.col("total")).filter((F.col("share") >= min_share) & ~F.coalesce("clash", F.lit(False)))
    return found.select(*KEYS, "n_windows", "share", F.coalesce("changed", F.lit(False)).alias("changed"))


def _by_run(matched: DataFrame, window: int) -> DataFrame:
    """Items of which a document holds ``RUN`` words in a row, with consistent values."""
    words = matched.filter((F.col("length") >= RUN) & F.col("telling")).select(*KEYS, "total", "start", "place", F.posexplode_outer("words"))
    words = words.select(*KEYS, "total", "start", (F.col("place") + F.col("pos")).alias("at"), "col.slots", "col.values").distinct()
    aligned, same_slot = (Window.partitionBy(*KEYS, "start", *more).orderBy("at") for more in ([], ["slots"]))
    # a run starts after the last gap, and after the last place whose value a later one contradicts
    gap = F.when(F.coalesce(F.lag("at").over(aligned) != F.col("at") - 1, F.lit(True)), F.col("at") - 1)
    clash = F.when(F.lag("values").over(same_slot) != F.col("values"), F.lag("at").over(same_slot))
    words = words.withColumns({"gap": gap, "clash": clash})
    before = F.max(F.greatest("gap", "clash")).over(aligned)
    swapped = F.max(F.when(F.col("slots") != F.col("values"), F.col("at"))).over(aligned)
    runs = words.withColumns({"before": before, "swapped": swapped}).filter(F.col("at") - F.col("before") >= RUN)
    n_windows = F.least(F.col("at") - F.col("before") - window + 1, F.col("total")).cast("long")
    changed = F.coalesce(F.col("swapped") > F.col("before"), F.lit(False))
    return runs.select(*KEYS, n_windows.alias("n_windows"), (n_windows / F.col("total")).alias("share"), changed.alias("changed"))


def _best(found: DataFrame) -> DataFrame:
    """One row per document and item: the occurrence with most windows, unchanged ones first."""
    best = found.groupBy(*KEYS).agg(F.max(F.struct("n_windows", "share", (~F.col("changed")).alias("same"))).alias("b"))
    return best.select(*KEYS, "b.n_windows", "b.share", (~F.col("b.same")).alias("reparameterised"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(broadcast_if_small(found), same, "left_anti")


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    docs, benchmark = scan(spark, data_dir, "documents"), scan(spark, data_dir, "benchmark")
    return leaks(docs, benchmark).drop("text_hash")
