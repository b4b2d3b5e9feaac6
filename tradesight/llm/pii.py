"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed data is found by fixed rules (``BASE``) and always reported. Beyond
them, wider generators propose spans that merely look like personal data and may
overlap anything. Boosted trees judge each proposal by its format and by the
words before it; one that clears its kind's calibrated threshold, and touches no
span of the fixed rules, is reported too.

No labels are needed. Data that the fixed rules found is rewritten in the forms people
use to hide or shorten it ("name [at] host [dot] org"), which gives examples of what to
find; near misses made from the same data ("name [at] host"), and all proposals that no
fixed rule confirms, are examples of what to leave. The trees learn from counts
of every combination of feature values over all documents, so the training table
stays small however many documents there are. One part of the documents is left
out of those counts and sets the thresholds. The fitted trees become a plain SQL
expression: the texts are read once, by expressions that Spark runs itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.session import stage

KINDS = ("email", "ip", "card", "phone")
# The possessive forms find the same matches as plain ones, in one pass over any text.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?i)(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?(?:@|[(\[{]\x20?at\x20?[)\]}])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?)[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9])[0-9]++(?:(?:[.:]|[(\[{]\.[)\]}])[0-9]++){3,}+",
    "number": r"(?<![\p{L}0-9])[+(]{0,2}+[0-9](?:[\x20().-]{0,3}+[0-9]){6,}+[A-Za-z]?+",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CUES = r"(?i)(mail|phone|call|tel|fax|mobile|card|visa|credit|address|contact|host|server)\W*$"
MARK, NOT_MARK = "\x01", "\x02"
CONTEXT_CHARS = 24
CHUNK_PIECES = 128
SPAN = "struct<start:int,end:int,match:string,before:string>"
FEATURES = ("generator", "digits", "separators", "prefix", "bracket", "letters", "open", "cue", "valid")
PRECISION, LEAST_PROPOSALS, CALIBRATION_PARTS = 0.98, 30, 4


def _bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often it is used there."""
    return F.transform(F.array(value), then)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, as an array of start, end, match and the characters before.

    Positions count code points. Each match is set between marks and the text cut
    at them, so pieces alternate between what lies outside and inside. A list that
    grows inside ``aggregate`` is copied at every step; pieces are therefore taken
    in chunks, each of which begins outside a match.
    """
    pieces = F.split(F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(NOT_MARK)), F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK)

    def step(so_far: Column, piece: Column) -> Column:
        end = so_far["at"] + F.length(piece)
        span = F.struct(so_far["at"].alias("start"), end.alias("end"), piece.alias("match"), so_far["last"].alias("before"))
        return F.struct(end.alias("at"), (~so_far["inside"]).alias("inside"), F.right(piece, F.lit(CONTEXT_CHARS)).alias("last"),
                        F.when(so_far["inside"], F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"]).alias("found"))

    def spans(chunk: Column, start: Column) -> Column:
        begin = F.struct(start.alias("at"), F.lit(False).alias("inside"), F.lit("").alias("last"), F.array().cast(f"array<{SPAN}>").alias("found"))
        return F.aggregate(chunk, begin, step, lambda x: x["found"])

    def starts(chunks: Column) -> Column:
        return F.aggregate(chunks, F.array(F.lit(0)), lambda ends, chunk: F.concat(
            ends, F.array(F.element_at(ends, -1) + F.length(F.array_join(chunk, "")))))

    def cut(pieces: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(CHUNK_PIECES)), lambda i: F.slice(pieces, i, CHUNK_PIECES))

    return _bind(_bind(pieces, cut), lambda chunks: _bind(starts(chunks), lambda at: F.flatten(
        F.transform(chunks, lambda chunk, i: spans(chunk, at[i])))))


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) + 1 - place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """What a base match must also fulfil."""
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        digits = digits_of(match)
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits_of(match)).between(9, 15)
    return F.lit(True)


def _prefix(match: Column) -> Column:
    """How a number begins: 1 for a plus, 2 for the two zeros dialled in its place."""
    return F.when(match.rlike(r"^\(?\+"), 1).when(match.startswith("00"), 2).otherwise(0)


def _place(generator: str, match: Column) -> Column:
    """The kind (its place in ``KINDS``) that a proposal would be."""
    if generator == "number":
        return F.when((_prefix(match) == 0) & (F.length(digits_of(match)) >= 13), KINDS.index("card")).otherwise(KINDS.index("phone"))
    return F.lit(KINDS.index(generator))


def _is_valid_rewritten(generator: str, match: Column) -> Column:
    """Whether a proposal fulfils its kind's fixed rule once hidden signs are written out."""
    if generator == "email":
        plain = F.regexp_replace(F.regexp_replace(match, r"(?i)[(\[{]\x20?at\x20?[)\]}]", "@"), r"(?i)[(\[{]\x20?dot\x20?[)\]}]", ".")
        return F.replace(plain, F.lit(" ")).rlike(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++$")
    if generator == "ip":
        return is_valid("ip", F.regexp_replace(match, r"[(\[{)\]}]", ""))
    card = _place(generator, match) == KINDS.index("card")
    return F.when(match.rlike("[A-Za-z]$"), False).when(card, is_valid("card", match)).otherwise(is_valid("phone", match))


def _features(generator: str, span: Column) -> Column:
    match = span["match"]
    capped = lambda x, most: F.least(x, F.lit(most)).cast("int")
    values = [F.lit(list(WIDE).index(generator)), capped(F.length(digits_of(match)), 25), capped(F.length(F.regexp_replace(match, r"[^\x20().:-]", "")), 10),
              _prefix(match), match.rlike(r"[(\[{]").cast("int"), capped(F.length(F.regexp_replace(match, "[^A-Za-z]", "")), 30),
              span["before"].rlike(r"(^|\s)$").cast("int"), span["before"].rlike(CUES).cast("int"), _is_valid_rewritten(generator, match).cast("int")]
    return F.struct(*[F.coalesce(v, F.lit(0)).alias(name) for name, v in zip(FEATURES, values, strict=True)])


def _rewritten(kind: str, span: Column) -> list[tuple[str, Column, Column, int]]:
    """Confirmed data in other forms: (generator, match, characters before, whether it should still be found)."""
    match, before = span["match"], span["before"]
    if kind == "email":
        at = F.replace(match, F.lit("@"), F.lit(" [at] "))
        return [("email", F.regexp_replace(at, r"\.(?=[^\]]*+$)", " [dot] "), before, 1), ("email", F.regexp_replace(at, r"(\] [A-Za-z0-9-]++).*+$", "$1"), before, 0)]
    if kind == "ip":
        hidden = F.replace(match, F.lit("."), F.lit("[.]"))
        return [("ip", hidden, before, 1), ("ip", F.concat(hidden, F.lit("999")), before, 0), ("ip", F.replace(match, F.lit("."), F.lit(":")), before, 0)]
    if kind == "card":
        dotted = F.regexp_replace(digits_of(match), "([0-9]{4})(?=[0-9])", "$1.")
        # Another last digit never passes the check sum.
        wrong = lambda m: F.concat(F.left(m, F.length(m) - 1), F.translate(F.right(m, F.lit(1)), "0123456789", "1234567890"))
        return [("number", dotted, before, 1), ("number", wrong(dotted), before, 0), ("number", wrong(match), before, 0)]
    bare = F.replace(match, F.lit("+"))
    return [("number", F.concat(F.lit("00"), bare), before, 1), ("number", bare, F.lit("call "), 1), ("number", bare, F.lit("of "), 0)]


def _examples(kind: str) -> Column:
    """What the trees learn from one fixed rule's valid matches, in the form of proposals."""

    def rewrite(span: Column) -> Column:
        return F.array(*[F.struct(_place(g, match).alias("place"), F.lit(found).alias("confirmed"), _features(g, {"match": match, "before": before}).alias("x"))
                         for g, match, before, found in _rewritten(kind, span)])

    examples = F.flatten(F.transform(F.filter(kind, lambda s: is_valid(kind, s["match"])), rewrite))
    # A long phone number without its prefix looks like a card and teaches nothing.
    return F.filter(examples, lambda e: e["place"] == KINDS.index(kind))


def _overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def _confirmed(place: int, kind: str) -> Column:
    """The valid matches of one fixed rule, from the column named after it."""
    return F.transform(F.filter(kind, lambda s: is_valid(kind, s["match"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _proposals(generator: str) -> Column:
    """One generator's spans with the kind each would be, its features, and whether a fixed rule found data there."""
    return F.transform(f"wide_{generator}", lambda s: F.struct(
        s["start"].alias("start"), _place(generator, s["match"]).alias("place"), s["end"].alias("end"),
        _overlaps(F.col("base"), s).cast("int").alias("confirmed"), _features(generator, s).alias("x")))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, base, proposals, examples)``, stored: confirmed spans, the generators' with features, and rewritten data to learn from."""
    text = whole_text(quoted(docs, text_col))
    found = stage(docs.select(quoted(docs, id_col).alias("doc_id"), *[matches(text, BASE[k]).alias(k) for k in KINDS],
                              *[matches(text, p).alias(f"wide_{k}") for k, p in WIDE.items()]))
    rows = found.withColumn("base", F.concat(*[_confirmed(place, kind) for place, kind in enumerate(KINDS)]))
    return rows.select("doc_id", "base", F.concat(*map(_proposals, WIDE)).alias("proposals"), F.concat(*map(_examples, KINDS)).alias("examples"))


def _tree_sql(node, value: dict[int, str]) -> str:
    """One regression tree as a CASE expression; ``value`` gives the SQL of each feature."""
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction()))
    split = node.split()
    return (f"CASE WHEN {value[split.featureIndex()]} <= {float(split.threshold())!r} "
            f"THEN {_tree_sql(node.leftChild(), value)} ELSE {_tree_sql(node.rightChild(), value)} END")


def fit_trees(counts: DataFrame, rounds: int = 8, depth: int = 3) -> str | None:
    """Boosted trees over ``counts`` (features, confirmed, n) as SQL for the probability, or None without both classes.

    The SQL reads the features as fields of ``x``.
    """
    if counts.select("confirmed").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counts.select("x.*", "confirmed", "n"))
    # Hidden data in the texts counts as unconfirmed; a leaf needs more rows than such cases make up.
    model = GBTClassifier(labelCol="confirmed", weightCol="n", maxIter=rounds, maxDepth=depth, minWeightFractionPerNode=0.01, seed=7,
                          checkpointInterval=-1).fit(rows.coalesce(1))
    value = {i: f"x.{name}" for i, name in enumerate(FEATURES)}
    total = " + ".join(f"{w!r} * ({_tree_sql(t._call_java('rootNode'), value)})" for t, w in zip(model.trees, model.treeWeights, strict=True))
    return f"1 / (1 + exp(-2 * ({total})))"


def thresholds(judged: DataFrame) -> dict[int, float]:
    """By kind, the lowest probability from which on at least ``PRECISION`` of the proposals are confirmed.

    ``judged`` has place, probability, confirmed, n. A kind without such a point,
    or with under ``LEAST_PROPOSALS`` proposals above it, gets none.
    """
    steps = judged.groupBy("place", "probability").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("confirmed")).alias("good"))
    above = steps.alias("a").join(steps.alias("b"), (F.col("a.place") == F.col("b.place")) & (F.col("b.probability") >= F.col("a.probability")))
    sums = above.groupBy("a.place", "a.probability").agg(F.sum("b.n").alias("n"), F.sum("b.good").alias("good"))
    cleared = sums.where((F.col("n") >= LEAST_PROPOSALS) & (F.col("good") >= PRECISION * F.col("n")))
    return {r[0]: r[1] for r in cleared.groupBy("place").agg(F.min("probability")).collect()}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, base, added. Both are arrays of (start, place, end, kind), sorted.

    ``base`` holds the spans of the fixed rules, ``added`` those the trees add.
    Null texts are empty and have none; repeated rows come back as often as
    given, an empty table gives no rows. Other columns are ignored. Where texts
    hold too little plain data of a kind to learn from, nothing of it is added.
    """
    found = find_spans(docs, id_col, text_col)
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_PARTS)), F.lit(0))
    unconfirmed = F.transform(F.filter("proposals", lambda p: p["confirmed"] == 0), lambda p: F.struct(p["place"], p["confirmed"], p["x"]))
    counts = stage(found.select((part == 0).alias("aside"), F.explode(F.concat("examples", unconfirmed)).alias("p")).groupBy(
        "aside", F.col("p.place").alias("place"), F.col("p.x").alias("x"), F.col("p.confirmed").alias("confirmed")).agg(F.count(F.lit(1)).alias("n")))
    sql = fit_trees(counts.where(~F.col("aside")))
    cuts = thresholds(counts.where("aside").withColumn("probability", F.round(F.expr(sql), 6))) if sql else {}
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    if not cuts:
        return found.select("doc_id", F.array_sort("base").alias("base"), none.alias("added"))
    probable = reduce(lambda a, b: a | b, [(F.col("p.place") == place) & (F.round(F.expr(sql), 6) >= cut) for place, cut in cuts.items()])
    # Few feature combinations clear the threshold; they are looked up, not recomputed.
    combinations = counts.select("place", "x").distinct().select(F.struct("place", "x").alias("p"), "x").where(probable)
    wanted = F.broadcast(combinations.agg(F.collect_set(F.xxhash64("p.place", "p.x")).alias("wanted")))
    added = F.transform(F.filter("proposals", lambda p: (p["confirmed"] == 0) & F.array_contains("wanted", F.xxhash64(p["place"], p["x"]))),
                        lambda p: F.struct(p["start"].alias("start"), p["place"].alias("place"), p["end"].alias("end"),
                                           F.element_at(F.array(*map(F.lit, KINDS)), p["place"] + 1).alias("kind")))
    return found.crossJoin(wanted).select("doc_id", F.array_sort("base").alias("base"), F.array_sort(added).alias("added"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every one of ``documents``: counts and a digest of the fixed rules' spans, and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("added").cast("long").alias("n_added"))
