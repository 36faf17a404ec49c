"""Secret scans: credentials in texts, told from look-alikes by a random forest.

Patterns find every string that could be a credential.  Most are none: checksums, order
numbers, file names, placeholders.  A forest decides on each by its length, its character
transitions, how much of it dictionary words cover, the path of its document and the words beside
it.  All steps are DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.llm.texts import whole
from ward_analytics.session import stored

#: Starts by which vendors mark their keys; what follows one needs no digit.
VENDOR = r"(?:AKIA|ASIA|gh[opsur]_|github_pat_|sk_live_|sk-|xox[abp]-|AIza|glpat-)"
#: What stands before a value, and the value: what is assigned to a name of a credential, what follows "Bearer", what a
#: vendor marks, and long strings with a digit.
PLACES = [
    (r"(?i:(?:password|passwd|pwd|secret|token|api_?key|access_?key|auth(?!or(?!i[sz]))|bearer)[a-z_]{0,20}[\"']?\s{0,3}[:=]\s{0,3}[\"']?)",
     r"[^\s\"',;|]{8,}"),
    (r"(?i:\bbearer\s{1,3})", r"[^\s\"',;|]{16,}"),
    ("(?<![A-Za-z0-9])", VENDOR + "[A-Za-z0-9+/_-]{12,}={0,2}"),
    ("(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])", "[A-Za-z0-9+/_-]{16,}={0,2}"),
]
NEAR = 40
#: Common words in names and placeholders, looked for inside a candidate.
DICTIONARY = ("about access account address admin article backup build change client code config count data "
              "date default demo document download draft dummy example file final folder group home image "
              "index info item letter list local login media message model name news notes number order page "
              "part password path photo place private product profile project public read record release "
              "report sample save search secret section server service source start store summary table "
              "test text title token update upload user value version view week work your").split()
CREDENTIAL_WORDS = r"(?i)(secret|token|api.?key|passw|pwd|credential|bearer|auth|private.?key|access.?key)"
DIGEST_WORDS = r"(?i)(commit|sha-?\d|md5|checksum|digest|hash|uuid|revision|order|invoice|isbn|card|phone|account)"
FEATURES = ["length", "vendor_prefix", "transitions", "distinct", "digits", "upper", "covered", "test_path", "credential_word",
            "digest_word", "assigned", "quoted", "in_address"]
THRESHOLD = 0.5
#: Rows of the built-in labelled findings.
LABELLED = 6000


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def with_features(findings: DataFrame) -> DataFrame:
    """Adds the forest's inputs to rows of value, before, after (texts beside it) and path."""
    v, before = F.col("value"), F.col("before")
    changes = "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"
    found = {
        "length": F.length(v),
        "vendor_prefix": v.rlike("^" + VENDOR),
        "transitions": _share(v, changes),
        "distinct": F.size(F.array_distinct(F.split(v, ""))) / F.length(v),
        "digits": _share(v, "[0-9]"),
        "upper": _share(v, "[A-Z]"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(v), "|".join(DICTIONARY), "")) / F.length(v),
        "test_path": F.coalesce("path", F.lit("")).rlike("(?i)(test|example|sample|fixture|docs?/)"),
        "credential_word": before.rlike(CREDENTIAL_WORDS),
        "digest_word": before.rlike(DIGEST_WORDS),
        "assigned": before.rlike(r"[:=]\s*[\"'`]?$"),
        "quoted": before.rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]"),
        "in_address": before.rlike(r"(://|www\.)\S*$"),
    }
    return findings.withColumns({k: c.cast("double") for k, c in found.items()})


def labelled_findings(spark: SparkSession, rows: int = LABELLED) -> DataFrame:
    """Built-in training data: value, before, after, path and label (1: a secret).

    Generated credentials and look-alikes in typical surroundings.  Random values are secrets
    when they are assigned to a credential's name, and values with a vendor's prefix anywhere.
    """
    h = F.sha1(F.col("id").cast("string"))
    mixed = F.base64(F.unhex(F.concat(h, F.md5(h))))
    random_values = [h, F.md5(h), F.substring(mixed, 1, 40), F.substring(mixed, 5, 24), F.substring(h, 1, 20)]
    letters = F.translate(h, "0123456789", "ghijkmnpqr")
    chosen = F.concat(F.substring(letters, 1, 6), F.substring(F.conv(F.substring(h, 1, 9), 16, 10), 2, 2))  # as people choose passwords
    random_values += [chosen, F.concat(chosen, F.lit("!")), F.concat(chosen, chosen), F.concat(F.initcap(F.substring(letters, 9, 7)), F.lit("2024"))]
    vendor = [F.concat(F.lit("AKIA"), F.upper(F.substring(h, 1, 16))), F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))),
              F.concat(F.lit("ghp_"), F.substring(F.regexp_replace(mixed, "[+/=]", "x"), 1, 36)),
              F.concat(F.lit("sk_live_"), F.substring(F.regexp_replace(mixed, "[+/=]", "y"), 1, 24))]
    word = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64("id"), F.lit(len(DICTIONARY))) + 1).cast("int"))
    digits = F.regexp_replace(F.conv(F.substring(h, 1, 15), 16, 10), "^", "4")
    plain = [F.concat(F.lit("your-"), word, F.lit("-key-"), F.substring(digits, 1, 4)),
             F.concat(word, F.lit("_report_2024_"), word, F.lit("_final")),
             F.concat(F.lit("example_"), word, F.lit("_000000000")), F.lit("xxxxxxxxxxxxxxxxxxx1"),
             F.substring(digits, 1, 16), F.concat(word, F.lit("/"), word, F.lit("-"), F.substring(digits, 1, 6), F.lit("/index")),
             F.concat(F.lit("sk-"), word, F.lit("-page-"), word)]
    naming = ['token = "', "api_key: ", "password='", "Authorization: Bearer ", "AWS_SECRET_ACCESS_KEY=", '"client_secret": "',
              "secret=", "access token "]
    other = ["commit ", "sha256:", "md5 checksum ", "order ", "https://site.example/files/", "card ", "and then the ",
             "see ", 'revision="', "uuid: "]
    values, surroundings = [*random_values, *vendor, *plain], [*naming, *other]

    def pick(options, seed):
        at = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(options)))
        return at, F.element_at(F.array(*options), (at + 1).cast("int"))

    which, value = pick(values, 1)
    where, beside = pick([F.lit(s) for s in surroundings], 2)
    secret = ((which < len(random_values)) & (where < len(naming))) | (
        (which >= len(random_values)) & (which < len(random_values) + len(vendor)))
    return spark.range(rows).select(
        value.alias("value"), F.concat(F.lit("some words "), beside).alias("before"),
        F.when(beside.endswith('"'), '" more').when(beside.endswith("'"), "' more").otherwise(" more").alias("after"),
        F.when(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(8)) == 0, "docs/example").otherwise("src/main").alias("path"),
        secret.cast("double").alias("label"))


def train(findings: DataFrame) -> PipelineModel:
    """The forest fitted to labelled findings (value, before, after, path, label)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=20, maxDepth=7, seed=7, subsamplingRate=0.8),
    ]).fit(with_features(findings))


def candidates(docs: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """A row for every place of a possible secret: key, text_hash, start (from 1), value, before, after, path."""
    t, found = whole(text), []
    for before, value in PLACES:
        # each match begins where the last one ended, so their lengths give the places in a single pass
        pattern = F.lit(rf"\G((?s:.*?){before})({value})")
        matches = F.regexp_extract_all(t, pattern, F.lit(0))
        values = F.when(F.size(matches) > 0, F.regexp_extract_all(t, pattern, F.lit(2))).otherwise(F.array().cast("array<string>"))
        read = F.aggregate(matches, F.lit(0), lambda n, m: n + F.length(m))
        rest = F.when(F.size(matches) > 0, F.substr(t, read + 1, F.lit(NEAR)))
        found.append(F.struct(matches.alias("matches"), values.alias("values"), rest.alias("rest")))
    per_place = (docs.select(F.col(key), F.xxhash64(t).alias("text_hash"), F.col(path).alias("path"),
                             F.monotonically_increasing_id().alias("_row"), F.array(*found).alias("_found"))
                 .where(F.exists("_found", lambda f: F.size(f["matches"]) > 0))
                 .select("*", F.posexplode("_found").alias("_kind", "_of")).drop("_found")
                 .select("*", F.posexplode(F.transform(F.col("_of.matches"), lambda m, i: F.struct(
                     F.length(m).alias("length"), F.get("_of.values", i).alias("value"),
                     F.right(F.concat(F.coalesce(F.get("_of.matches", i - 1), F.lit("")), F.left(m, F.length(m) - F.length(F.get("_of.values", i)))),
                             F.lit(NEAR)).alias("before"),
                     F.coalesce(F.left(F.get("_of.matches", i + 1), F.lit(NEAR)), "_of.rest").alias("after")))).alias("_n", "_at"))
                 .select(key, "text_hash", "path", "_row", "_kind", "_n", "_at.*").repartition("_row"))
    so_far = Window.partitionBy("_row", "_kind").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum("length").over(so_far) - F.length("value") + 1
    return (per_place.withColumn("start", start.cast("int"))
            .where(~(F.col("before").rlike("[A-Za-z0-9]$") | F.col("after").rlike("^[A-Za-z0-9]")))
            .dropDuplicates(["_row", "start", "value"]).select(key, "text_hash", "path", "value", "start", "before", "after"))


def scan(docs: DataFrame, model: PipelineModel | None = None, key: str = "doc_id", text: str = "text",
         path: str = "source") -> DataFrame:
    """Every possible secret in the whole texts, judged: key, text_hash, start, value, score, is_secret.

    ``start`` counts characters from 1.  Null and empty texts have no findings, a null path counts
    as unknown.  Without ``model`` the built-in labelled findings train one.
    """
    model = model or train(labelled_findings(docs.sparkSession))
    judged = model.transform(with_features(candidates(docs, key, text, path)))
    return judged.select(key, "text_hash", "start", "value", vector_to_array("probability")[1].alias("score")
                         ).withColumn("is_secret", F.col("score") >= THRESHOLD)


def redact(docs: DataFrame, model: PipelineModel | None = None, key: str = "doc_id", text: str = "text",
           path: str = "source", instead: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced in ``text``; all rows and columns stay."""
    secrets = stored(scan(docs, model, key, text, path).where("is_secret")
                     .groupBy(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"))
                     .agg(F.sort_array(F.collect_set("value"), asc=False).alias("_secrets")), "secrets")
    cleaned = F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(
        F.aggregate("_secrets", F.col(text), lambda t, s: F.replace(t, s, F.lit(instead))))
    return (docs.join(secrets, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(whole(text)) == F.col("_hash")), "left")
            .withColumn(text, cleaned).select(*docs.columns))
