"""Find and redact personal data, with DataFrame functions alone.

Strict patterns (e-mail and IP addresses, card and phone numbers) always count. Wider patterns propose further
spans that may overlap: disguised addresses, numbers that could be phones or identity numbers, account numbers.
Boosted trees judge those by their format and by the words before them, each kind against its own threshold.

There are no labelled spans to learn from, so the trees are trained on sentences built from templates, half of
them with personal data. A quarter of the sentences sets the thresholds. The trees become one SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.spans import count_of_kind, span_list
from vitrine.llm.storage import free_name

# Possessive quantifiers (++) keep the time in proportion to the text. A match may start in the middle of a run
# only where the last match ended (\\G).
#: Strict kinds, in the order in which equal starts are listed.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wider kinds, which the trees judge.
WIDE = {
    "address": r"(?i)(?<![\w.])[\w.+-]{1,64}+ ?(?:\(at\)|\[at\]| at ) ?[\w-]{1,64}+ ?(?:\(dot\)|\[dot\]| dot ) ?[a-z]{2,10}",
    "number": r"(?<![\w.+-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}+(?![\w-])",
    "account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
}
# A quick test that a text may hold the kind at all.
_HINTS = {
    "email": r"@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]",
    "address": r"(?i)[(\[ ]at[)\] ].{1,70}[(\[ ]dot[)\] ]", "number": r"[0-9](?:[ ()./-]{0,2}[0-9]){6}",
    "account": r"\b[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
}

#: Characters before a span that are searched for words that explain it.
CONTEXT = 40
_PERSONAL_WORDS = r"(?i)\b(?:call|phone|tel|mobile|cell|fax|contact|reach|ssn|social|passport|iban|account|born|mail|text me|whatsapp)\b"
_OTHER_WORDS = r"(?i)\b(?:order|invoice|isbn|version|serial|item|model|part|ticket|ref|page|id|sku|no|figure|on|since|total|sum)\b"

#: Share of true personal data that the accepted spans of a kind must reach on held-back sentences.
PRECISION = 0.97
#: Built sentences for training.
SENTENCES = 4000

# "#" stands for a random digit and "^" for a random capital. The sentences are made up for training.
_PERSONAL = [
    "Please call (###) ###-#### today", "Tel ###-###-####", "my phone is ### ### ####", "contact: 0#### #######",
    "her SSN is ###-##-####", "social security ###-##-####", "reach me at ###.###.####", "write me, ###-###-####",
    "mail jane.doe (at) example (dot) com", "contact me: sam at example dot org", "write joe [at] mail [dot] net",
    "IBAN ^^## #### #### #### #### ##", "account ^^## ^^^^ #### #### ####", "transfer to ^^####################",
]
_OTHER = [
    "order ######### shipped", "invoice no ####-####-####", "ISBN ###-#-##-######-#", "on 20##-0#-1# 1# at noon",
    "serial ############", "total ####### units", "between 1###-1### and 2000", "item ###/####/####", "###########",
    "look at this dot com bubble", "stop at each dot and", "meet at noon dot the i", "part ^^## ^^^^ ^^^^ fits",
    "model ^^##^^^^^^^^", "##############", "since 1### 1### 1###",
]

FEATURES = {
    "digits": lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")),
    "length": lambda s: F.length(s["value"]),
    "marks": lambda s: F.length(F.regexp_replace(s["value"], r"[\w ]", "")),
    "spaces": lambda s: F.length(F.regexp_replace(s["value"], "[^ ]", "")),
    "groups": lambda s: F.size(F.split(s["value"], "[^0-9A-Za-z]+")),
    "phone_like": lambda s: s["value"].rlike(r"^(?:\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|0[0-9]{2,4} [0-9]{6,8})$"),
    "identity_like": lambda s: s["value"].rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    "bracketed": lambda s: s["value"].rlike(r"[(\[](?:at|dot)[)\]]"),
    "personal_word": lambda s: s["before"].rlike(_PERSONAL_WORDS),
    "other_word": lambda s: s["before"].rlike(_OTHER_WORDS),
    "account": lambda s: s["kind"] == "account",
    "address": lambda s: s["kind"] == "address",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running_total(numbers: Column) -> Column:
    """The sum of all earlier numbers for each one. Sums of 128 numbers each keep the work small for long arrays."""
    add = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    count = F.ceil(F.size(numbers) / 128).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count), lambda b: add(F.slice(numbers, b * 128 + 1, F.lit(128))))
    return let(
        blocks,
        lambda sums: F.transform(
            numbers,
            lambda _, i: add(F.slice(sums, F.lit(1), F.floor(i / 128).cast("int")))
            + add(F.slice(numbers, i - i % 128 + 1, i % 128)),
        ),
    )


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Structs of ``kind``, ``start``, ``end``, ``value`` and ``before`` for each match, in code points."""
    # The text between matches and the matches themselves tell where each match lies.
    parts = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.array().cast("array<struct<kind string, start int, end int, value string, before string>>")

    def located(p: Column) -> Column:
        lengths = F.zip_with(p["between"], p["found"], lambda a, b: F.length(a) + F.coalesce(F.length(b), F.lit(0)))
        return let(
            let(lengths, running_total),
            lambda starts: F.transform(
                p["found"],
                lambda value, i: let(
                    starts[i] + F.length(p["between"][i]),
                    lambda start: F.struct(
                        F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                        value.alias("value"), F.right(p["between"][i], F.lit(CONTEXT)).alias("before"),
                    ),
                ),
            ),
        )

    return F.when(text.rlike(_HINTS[kind]), let(parts, located)).otherwise(none)


def is_valid(span: Column) -> Column:
    """Whether a match of a strict pattern is what it looks like."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    count = F.length(digits)
    small = F.forall(F.split(span["value"], r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(span["kind"] == "ip", small)
        .when(span["kind"] == "card", count.between(14, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", count.between(10, 15))
        .otherwise(F.lit(True))
    )


def strict_spans(text: Column) -> Column:
    return F.filter(F.concat(*(matches(text, kind, pattern) for kind, pattern in STRICT.items())), is_valid)


def wide_spans(text: Column) -> Column:
    return F.concat(*(matches(text, kind, pattern) for kind, pattern in WIDE.items()))


def training_sentences(spark: SparkSession, count: int = SENTENCES) -> DataFrame:
    """``text`` and ``label`` of made-up sentences."""

    def filled(templates: list[str]) -> Column:
        template = F.element_at(F.array(*map(F.lit, templates)), (F.pmod(F.xxhash64("id"), F.lit(len(templates))) + 1).cast("int"))
        draw = lambda i, n: F.pmod(F.xxhash64("id", i), F.lit(n)).cast("int")

        def fill(c: Column, i: Column) -> Column:
            return F.when(c == "#", draw(i, 10).cast("string")).when(c == "^", F.char(draw(i, 26) + 65)).otherwise(c)

        return F.array_join(F.transform(F.split(template, ""), fill), "")

    label = F.col("id") % 2
    text = F.when(label == 1, filled(_PERSONAL)).otherwise(filled(_OTHER))
    return spark.range(0, count, 1, 2).select("id", F.concat(F.lit("So "), text, F.lit(" ok")).alias("text"), label.cast("double").alias("label"))


def tree_expression(model: GBTClassificationModel, span: Column) -> Column:
    """The chance that ``span`` is personal, as the trees give it."""
    names = list(FEATURES)

    def of(node, values: Column) -> Column:
        if node.numDescendants() == 0:
            return F.lit(node.prediction())
        split = node.split()
        return F.when(values[names[split.featureIndex()]] <= split.threshold(), of(node.leftChild(), values)).otherwise(of(node.rightChild(), values))

    def score(values: Column) -> Column:
        trees = [of(tree._java_obj.rootNode(), values) * weight for tree, weight in zip(model.trees, model.treeWeights)]
        return 1 / (1 + F.exp(-2 * reduce(Column.__add__, trees)))

    return let(F.struct(*(f(span).cast("double").alias(name) for name, f in FEATURES.items())), score)


def train_span_model(spark: SparkSession) -> tuple[GBTClassificationModel, dict[str, float]]:
    """The trees, and for each wide kind the lowest score at which its spans reach :data:`PRECISION`."""
    spans = training_sentences(spark).select("id", "label", F.explode(wide_spans(F.col("text"))).alias("span"))
    rows = spans.select("id", "label", "span.kind", *(f(F.col("span")).cast("double").alias(f"_{n}") for n, f in FEATURES.items()))
    rows = VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="features").transform(rows).cache()
    held = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0
    model = GBTClassifier(maxDepth=3, maxIter=10, stepSize=0.4, seed=1).fit(rows.where(~held))
    scored = model.transform(rows.where(held)).select("kind", "label", vector_to_array("probability")[1].alias("score")).toPandas()
    rows.unpersist()
    thresholds = {}
    for kind in WIDE:
        own = scored[scored["kind"] == kind].sort_values("score", ascending=False)
        precise = own[own["label"].expanding().mean() >= PRECISION]
        # A kind for which no threshold is precise enough is never accepted.
        thresholds[kind] = max(float(precise["score"].min()), 0.5) if len(precise) else 2.0
    return model, thresholds


def with_personal_spans(docs: DataFrame, name: str = "spans") -> DataFrame:
    """``docs`` with a column ``name``: spans of personal data with ``kind``, ``start`` and ``end`` in code points.

    Strict spans come first where starts are equal, and may overlap each other. A wide span is added where the
    trees accept it and it overlaps no strict one. A missing or empty text has none.
    """
    model, thresholds = train_span_model(docs.sparkSession)
    threshold = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = F.create_map(*(F.lit(x) for i, kind in enumerate([*STRICT, *WIDE]) for x in (kind, i)))

    def judged(strict: Column) -> Column:
        apart = lambda s: ~F.exists(strict, lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"]))
        accepted = F.filter(wide_spans(text), lambda s: apart(s) & (tree_expression(model, s) >= threshold[s["kind"]]))
        ordered = F.transform(
            F.concat(strict, accepted),
            lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
        return F.transform(F.array_sort(ordered), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return docs.withColumn(name, let(strict_spans(text), judged))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets. Spans that overlap are replaced as one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        added = F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], added).otherwise(done["parts"]).alias("parts"),
        )

    finish = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars``, if there, counted anew."""
    spans = free_name(docs, "spans")
    found = with_personal_spans(docs, spans).withColumn("text", redact(F.col("text"), F.col(spans))).drop(spans)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*(f"`{c}`" for c in docs.columns))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts of each strict kind, a digest of those spans, and all spans as text."""
    found = with_personal_spans(docs.select("doc_id", "text"))
    strict = F.filter("spans", lambda s: s["kind"].isin(*STRICT))
    return found.select(
        "doc_id",
        *(count_of_kind("spans", kind).alias(f"n_{kind}") for kind in STRICT),
        F.sha2(span_list(strict), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
