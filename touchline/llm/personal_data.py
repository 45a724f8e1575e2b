"""Find and mask personal data: fixed formats, and secrets found by weak supervision.

E-mail and IP addresses, card and phone numbers have exact formats (`FORMATS`
and `_valid`). Access keys, passwords and the like have none: several labelers
(known prefixes, names of secrets, the words before, the mix of characters)
vote on each long token that could be one, expectation-maximisation estimates
from their agreement how reliable each labeler is, and a classifier over the
shape of the token is trained on the resulting probabilities and decides.

Only DataFrame expressions touch the texts. Training reads one count per
combination of votes and shape, a number that does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import let, stored, table
from touchline.llm.quality_rules import estimate_rates, posterior

# The possessive quantifiers and the look-behinds only keep long runs of one
# kind of character from being scanned again and again.
#: kind and pattern, in the order in which spans are listed
FORMATS = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
SECRET = "secret"
#: A token long enough to be a secret, with a digit in it.
CANDIDATE = r"(?<![!-~])(?=[!-/:-~]*+[0-9])[!-~]{15,}[A-Za-z0-9]"
KINDS = [k for k, _ in FORMATS] + [SECRET]
#: Beginnings of access keys in public documentation of their issuers.
KEY_PREFIXES = r"^(AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk-|sk_live_|xox[abp]-|eyJ)"
SECRET_NAMES = r"(?i)(password|passwd|pwd|secret|token|api_?key|access_?key)\s*[=:]"
SECRET_WORDS = r"(?i)(password|passwort|contrase|secret|token|key|login|credential)[^\n]{0,12}$"
CONTEXT = 30
#: (votes against, votes for) of each labeler, over the columns `match` and `before`
LABELERS = [
    ("FALSE", f"match RLIKE '{KEY_PREFIXES}'"),
    ("FALSE", f"match RLIKE r'{SECRET_NAMES}'"),
    ("FALSE", f"before RLIKE r'{SECRET_WORDS}'"),
    ("match RLIKE '@|://|^www[.]'", "FALSE"),
    ("NOT match RLIKE '[A-Za-z]' OR match RLIKE '^[A-Za-z]+[^A-Za-z0-9]*[0-9]{1,4}[^A-Za-z0-9]*$'", "match RLIKE '[A-Za-z][0-9]+[A-Za-z]+[0-9]+[A-Za-z]'"),
    ("length(regexp_replace(match, '[A-Za-z0-9]', '')) * 4 > length(match)", "match RLIKE '[A-Za-z0-9]{16,}' AND match RLIKE '[A-Za-z]'"),
]
#: What the classifier sees of a token
SHAPES = [
    "match RLIKE '[A-Za-z0-9]{16,}' AND match RLIKE '[A-Za-z]'",
    "match RLIKE '[=:]'",
    "match RLIKE '[A-Z]{3,}' AND NOT match RLIKE '[a-z]'",
    "match RLIKE '[A-Za-z][0-9]+[A-Za-z]+[0-9]+[A-Za-z]'",
    "match RLIKE '[@/]'",
    "match RLIKE '[A-Za-z]'",
    f"match RLIKE '{KEY_PREFIXES}'",
    f"match RLIKE r'{SECRET_NAMES}'",
]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the check of card numbers: from the right, every second one doubled."""

    def add(total: Column, i: Column) -> Column:
        return total + let(
            F.substring(F.reverse(_digits(match)), i + 1, F.lit(1)).cast("int") * (1 + i % 2), lambda d: d - F.when(d > 9, 9).otherwise(0)
        )

    return F.aggregate(F.sequence(F.lit(0), F.length(_digits(match)) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the pattern of `kind` counts."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.lpad(F.right(part, F.lit(3)), 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(_digits(match)).between(16, 19), _luhn(match)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Matches of one pattern with the length, and for secrets the end, of the text before each."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.right if kind == SECRET else lambda gap, n: F.lit("")

    def pieces(m: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        each = F.zip_with(m, F.slice(gaps, 1, F.size(m)), lambda x, g: F.struct(x.alias("match"), F.length(g).alias("gap"), before(g, F.lit(CONTEXT)).alias("before")))
        return F.when(F.size(m) > 0, each)

    return F.struct(F.lit(kind).alias("kind"), let(matches, pieces).alias("matches"))


def _train_shapes(rows: list[tuple[tuple[int, ...], float, int]], rounds: int = 400) -> list[float]:
    """Weights (the last is the bias) of a logistic regression on probabilities, by gradient descent."""
    total = sum(n for _, _, n in rows) or 1
    weights = [0.0] * (len(SHAPES) + 1)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for shape, p, n in rows:
            x = (*shape, 1)
            z = sum(w * v for w, v in zip(weights, x))
            error = (1 / (1 + math.exp(-max(min(z, 30), -30))) - p) * n / total
            slope = [s + error * v for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def _secret_weights(candidates: DataFrame) -> list[float]:
    """Train the classifier of secrets from the votes on all candidate tokens."""
    votes = [F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END").alias(f"v{i}") for i, (bad, good) in enumerate(LABELERS)]
    shapes = [F.expr(f"int({s})").alias(f"s{i}") for i, s in enumerate(SHAPES)]
    seen = candidates.select(*votes, *shapes)
    counted = [tuple(r) for r in seen.groupBy(*seen.columns).count().collect()]
    # A secret is the "bad text" of the estimate: turning the votes round makes one vote for a secret weigh.
    turned = [(tuple(-v for v in r[: len(LABELERS)]), r[len(LABELERS) : -1], r[-1]) for r in counted]
    share, rates = estimate_rates([(v, n) for v, _, n in turned], len(LABELERS))
    return _train_shapes([(shape, 1 - posterior(v, share, rates), n) for v, shape, n in turned])


def _is_secret(weights: list[float]) -> Column:
    """The classifier's decision on the column `match`."""
    score = F.lit(weights[-1])
    for w, shape in zip(weights, SHAPES):
        score = score + F.when(F.expr(shape), w).otherwise(0.0)
    return score >= 0


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all by default) of `docs`, and an array column `personal_data`.

    `docs` needs a string column `text`. Each element of `personal_data` is
    (kind_no, start, end, kind): code points from `start`, `end` not included,
    sorted by kind in the order of `KINDS`, then by start. Null and empty texts
    have no spans; repeated rows get equal results; an empty table stays empty.
    A column of `docs` already named `personal_data` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "personal_data"]
    text = F.coalesce("text", F.lit(""))
    patterns = [*FORMATS, (SECRET, CANDIDATE)]
    scanned = stored(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
            F.when(text.rlike("[0-9@]"), F.filter(F.array(*[_found(text, k, p) for k, p in patterns]), lambda f: f["matches"].isNotNull())).alias("found"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "personal-data",
    )
    matches = (
        scanned.where(F.size("found") > 0)
        .select("row", F.explode("found").alias("f"))
        .select("row", "f.kind", F.posexplode("f.matches").alias("no", "m"))
        .select("row", "kind", "no", "m.*")
    )
    weights = _secret_weights(matches.where(F.col("kind") == SECRET))
    so_far = Window.partitionBy("row", "kind").orderBy("no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.coalesce(*[F.when(F.col("kind") == k, _valid(k, F.col("match"))) for k, _ in FORMATS], _is_secret(weights))
    spans = (
        matches.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far).cast("int"))
        .where(valid)
        .select("row", F.struct(
            F.array_position(F.lit(KINDS), F.col("kind")).cast("int").alias("kind_no"),
            (F.col("end") - F.length("match")).alias("start"), "end", "kind",
        ).alias("span"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("personal_data"))
    )
    none = F.array().cast(spans.schema["personal_data"].dataType)
    return scanned.join(spans, "row", "left").select("doc.*", F.coalesce("personal_data", none).alias("personal_data"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every personal span of `text` replaced by its kind, as in `<email>`.

    Where spans overlap, the one that starts first is masked up to its end and
    the rest of the other one with it.
    """
    found = find_personal_data(docs)
    text = F.col("text")
    spans = F.sort_array(F.transform("personal_data", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begun = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def add(a: Column, s: Column) -> Column:
        gap = F.substring(text, a["end"] + 1, s["start"] - a["end"])
        part = F.when(s["start"] >= a["end"], F.concat(gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(a["end"], s["end"]).alias("end"), F.concat(a["parts"], F.array(part)).alias("parts"))

    masked = F.aggregate(spans, begun, add, lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["end"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("personal_data") > 0, masked).otherwise(text)).select(*docs.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document under `root`."""
    found = find_personal_data(table(spark, root, "documents"), ["doc_id"])
    fixed = [k for k, _ in FORMATS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[of_kind(k) for k in fixed],
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(fixed))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )
