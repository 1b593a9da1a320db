"""Personal data in texts: exact formats, and further spans that boosted trees select.

Four formats are found by fixed rules and always kept: e-mail and IP addresses, payment cards
and international phone numbers. Looser generators propose further spans with high recall:
number groups and spelled-out addresses, which may overlap the rules' spans and each other.
Boosted trees score them by format and neighbouring words; the spans above a calibrated
threshold that overlap nothing already kept are added.

The trees learn what the rules cannot find: spelled-out addresses and phone numbers without a
plus, against dates, order numbers and other harmless figures. The examples are made up and
stand between words of the corpus, so every corpus teaches all of these formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import bounded_sample
from mentorlake.llm.spans import MATCH, blocks, clear_of, digits, luhn, matches, once, running
from mentorlake.llm.trees import Score, boosted_trees

KINDS = ("email", "ip", "card", "phone")

#: Java patterns. Possessive quantifiers and look-behinds only save attempts that must fail.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = r"(?<![0-9A-Za-z.])[(]?[0-9](?:[ ().\-/]{0,2}+[0-9]){6,}+(?![0-9A-Za-z])|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9.-]{1,255}+(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]{1,63}+){0,8}+"
FEATURES = ["length", "figures", "groups", "distinct", "longest", "letters", "domain", "phone_word", "card_word", "mail_word", "number_word"]

#: Documents for fitting at most, and the precision a threshold must reach on held-out spans.
SAMPLE, PRECISION = 5000, 0.98


def _accepted(kind: str, match: Column) -> Column:
    figures = F.length(digits(match["value"]))
    if kind == "ip":
        return F.forall(F.split(match["value"], "[.]"), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return figures.between(13, 19) & luhn(digits(match["value"]))
    return figures.between(9, 15) if kind == "phone" else F.lit(True)


def rule_spans(text: Column, kind: str) -> Column:
    """The accepted matches of one kind, in order."""
    needed = {"email": "@", "phone": "+"}.get(kind)
    found = matches(text, PATTERNS[kind])
    if needed:
        found = F.when(F.contains(text, F.lit(needed)), found).otherwise(F.array().cast(MATCH))
    return F.filter(found, lambda match: _accepted(kind, match))


def _features(match: Column) -> dict[str, Column]:
    value, words = match["value"], F.lower(F.concat(match["before"], F.lit(" "), match["after"]))
    groups = F.split(F.regexp_replace(value, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+")
    word = lambda pattern: words.rlike(pattern).cast("double")
    return {
        "length": F.length(value).cast("double"),
        "figures": F.length(digits(value)).cast("double"),
        "groups": F.size(groups).cast("double"),
        "distinct": F.size(F.array_distinct(F.split(digits(value), ""))).cast("double"),
        "longest": F.array_max(F.transform(groups, F.length)).cast("double"),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")).cast("double"),
        "domain": value.rlike(r"(?:[.]| ?[(\[]dot[)\]] ?)[A-Za-z]{2,}[.-]*$").cast("double"),
        "phone_word": word(r"\b(tel|phone|call|fax|mobile)"),
        "card_word": word(r"\b(card|visa|credit|account|iban)"),
        "mail_word": word(r"\b(e-?mail|contact|write)"),
        "number_word": word(r"\b(order|version|invoice|isbn|page|no|part)\b"),
    }


def _with_rules(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumns({f"_{kind}": rule_spans(text, kind) for kind in KINDS})


def made_up_examples(documents: DataFrame) -> DataFrame:
    """(doc_id, text, label): lines with one loose span each, label 1 for personal data.

    Digits come from a hash of the document's id and words from its text; no line holds real
    data. Half of the documents put a telling word before the span, the others a word of theirs.
    """
    words = F.filter(F.split(F.substring(F.coalesce("text", F.lit("")), 1, 400), "[^A-Za-z]+"), lambda w: F.length(w) > 1)
    word = lambda i: F.lower(F.coalesce(F.get(words, F.lit(i)), F.lit("word")))
    seed = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    # 36 digits; the leading one of every group of three is not zero
    group = lambda i: (F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(900)) + 100).cast("string")
    number = F.concat(*(group(i) for i in range(12)))
    part = lambda start, length: F.substring(number, start, length)
    within = lambda i, low, high: F.lpad((F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(high - low + 1)) + low).cast("string"), len(str(high)), "0")
    year, month, day = within(20, 1900, 2099), within(21, 1, 12), within(22, 1, 28)
    a, b, c, d = part(1, 3), part(4, 3), part(7, 4), part(11, 2)
    text = F.lit
    personal = [
        ("phone", [text("("), a, text(") "), b, text("-"), c]),
        ("call", [a, text("-"), b, text("-"), c]),
        ("tel", [a, text("."), b, text("."), c]),
        ("mobile", [text("1 ("), a, text(") "), b, text("-"), c]),
        ("phone", [text("0"), a, text(" "), b, c]),
        ("fax", [text("00"), d, text(" "), a, text(" "), b, c]),
        ("contact", [word(3), text(" [at] "), word(4), text(".com")]),
        ("mail", [word(3), text("."), word(5), text("(at)"), word(4), text(".org")]),
        ("write", [word(3), text(" [at] "), word(4), text(" [dot] net")]),
    ]
    harmless = [
        ("on", [year, text("-"), month, text("-"), day]),
        ("page", [day, text("."), month, text("."), year]),
        ("from", [year, text("-"), year]),
        ("order", [part(1, 9)]),
        ("invoice", [part(1, 12)]),
        ("no", [part(1, 16)]),
        ("version", [d, text("."), a, text("."), b, text("."), part(7, 3)]),
        ("isbn", [text("978-"), part(1, 1), text("-"), part(4, 2), text("-"), part(7, 6), text("-"), part(2, 1)]),
        ("part", [a, text(" "), b, text(" "), part(7, 3)]),
        ("meet", [word(3), text(" [at] "), word(4)]),
    ]
    told = F.pmod(F.xxhash64(seed, F.lit("told")), F.lit(2)) == 0
    line = lambda hint, value: F.concat(word(1), text(" "), F.when(told, hint).otherwise(word(2)), text(" "), *value, text(" "), word(6))
    lines = [F.struct(line(h, v).alias("text"), F.lit(label).alias("label")) for label, some in ((1, personal), (0, harmless)) for h, v in some]
    return documents.select("doc_id", F.explode(F.array(*lines)).alias("line")).select("doc_id", "line.*")


def fit_selector(documents: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> tuple[Score, float]:
    """The trees' score and the least score at which held-out spans reach `precision`.

    Fits on examples made for about `sample` documents. If no threshold is precise enough, or there
    are no documents, the threshold is above 1: nothing is added to the rules' spans.
    """
    examples = made_up_examples(bounded_sample(documents.select("doc_id", "text"), sample))
    spans = examples.select("doc_id", "label", F.explode(matches(F.col("text"), LOOSE)).alias("match"))
    rows = spans.select(F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("fold"), "label", *(c.alias(n) for n, c in _features(F.col("match")).items())).persist()
    # a few documents make too few folds to hold one out
    folds = rows.agg(F.count_distinct("fold")).first()[0]
    fitting, held = (rows.where("fold > 0"), rows.where("fold = 0")) if folds == 3 else (rows, rows)
    if folds == 0:
        rows.unpersist()
        return (lambda features: F.lit(0.0)), 2.0
    score = boosted_trees(fitting, FEATURES)
    steps = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95]
    scored = held.select("label", score({name: F.col(name) for name in FEATURES}).alias("score"))
    hits = scored.agg(*(F.avg(F.when(F.col("score") >= step, F.col("label"))) for step in steps)).first()
    rows.unpersist()
    return score, next((step for step, share in zip(steps, hits) if share is not None and share >= precision), 2.0)


def find_personal_data(documents: DataFrame, selector: tuple[Score, float] | None = None) -> DataFrame:
    """`documents` with a column `spans`: array of struct(kind, start, end), sorted by the
    order of `KINDS` (added spans, of kinds `number` and `address`, last) and start.

    Positions count code points, ends are exclusive. A null or empty text has no spans.
    Repeated rows are treated alike; a column named spans is replaced.
    """
    score, threshold = selector or fit_selector(documents)
    rows = _with_rules(documents)
    rules = F.concat(*(F.col(f"_{kind}") for kind in KINDS))
    added = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    if threshold <= 1:
        described = F.transform(
            matches(F.col("text"), LOOSE),
            lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), *(c.alias(n) for n, c in _features(m).items())),
        )
        loose = F.filter(described, lambda m: score({name: m[name] for name in FEATURES}) >= threshold)
        kept = clear_of(loose, rules)
        sort = lambda m: F.when(m["letters"] > 0, "address").otherwise("number")
        added = F.transform(kept, lambda m: F.struct(sort(m).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    def named(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    spans = F.concat(*(named(kind, F.col(f"_{kind}")) for kind in KINDS), added)
    return rows.withColumn("spans", spans).drop(*(f"_{kind}" for kind in KINDS))


def redact(text: Column, spans: Column) -> Column:
    """`text` with every span (kind, start, end) replaced by its kind in angle brackets; of overlapping
    spans the first, and longest of equal starts, stands for all."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].cast("bigint").alias("start"), (-s["end"]).cast("bigint").alias("neg"), s["kind"].alias("kind"))))

    def fresh(rows: Column) -> Column:
        """Spans that begin where all earlier ones have ended, each with the end of the one before."""
        reached = running(F.transform(rows, lambda s: -s["neg"]), lambda a, b: F.greatest(a, b))
        return F.filter(F.arrays_zip(rows.alias("span"), reached.alias("after")), lambda row: row["span"]["start"] >= row["after"])

    def replaced(rows: Column) -> Column:
        """The text up to the last span of `rows`; cut out once, as finding a place in a long text takes time."""
        first, last = F.element_at(rows, 1)["after"], -F.element_at(rows, -1)["span"]["neg"]
        piece = lambda part, row: F.substring(part, (row["after"] - first + 1).cast("int"), (row["span"]["start"] - row["after"]).cast("int"))
        marked = lambda part: F.transform(rows, lambda row: F.concat(piece(part, row), F.lit("<"), row["span"]["kind"], F.lit(">")))
        return F.array_join(once(F.substring(text, (first + 1).cast("int"), (last - first).cast("int")), marked), "")

    whole = lambda rows: F.concat(F.array_join(F.transform(blocks(rows), replaced), ""), F.substring(text, (1 + F.array_max(F.transform(spans, lambda s: s["end"]))).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, once(once(order, fresh), whole)).otherwise(text)
