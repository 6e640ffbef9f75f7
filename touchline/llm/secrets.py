"""Find credentials in texts and remove false findings with a random forest.

Every long run of credential characters that holds a digit is a finding. The forest judges it by
its length, how often the kind of character changes, how much of it reads like
words of a dictionary, the path of its document and the words around it. It is
learned from labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import hash_fraction, read_documents, stored

# A run of credential characters, with dots inside and padding at its end, and the name that it is assigned to, if any.
# The name is bounded so that long words without blanks take linear time.
FINDING = (r"""(?:([\p{L}_./+-]{1,40}|[\p{L}0-9_./+-]{1,11})["']?[=:]["']?)?"""
           r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-](?:={1,2}(?![A-Za-z0-9+/_=-]))?)")

# At most about so many labelled findings are learned from.
LABELLED_FINDINGS = 20_000

# A group of three letters belongs to the dictionary if it makes up so much of all groups in words around findings:
# its share if all possible groups were equally frequent.
COMMON_SHARE = 1 / 26 ** 3

TREES = 30

NUMBERS = ["length", "changes", "digits", "capitals", "kinds", "dictionary"]
WORDS = ["path", "before", "further_before", "after"]


def findings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every finding with its document's path, its place among the words and the words around it."""
    words = (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(path_col).cast("string").alias("path"),
                              F.col(text_col).alias("text"))
             .filter(F.col("text").rlike("[0-9]"))
             .select("doc_id", "path", F.split("text", r"\s+").alias("words")))
    long = F.filter(F.transform("words", lambda word, i: F.struct(i.alias("place"), word.alias("word"))),
                    lambda x: (F.length(x["word"]) >= 12) & x["word"].rlike("[0-9]"))
    plain = lambda word: F.coalesce(F.lower(F.regexp_replace(word, r"[^\p{L}=:]", "")), F.lit(""))
    near = lambda by: plain(F.get("words", F.col("long.place") + by))
    all_of = lambda group: F.regexp_extract_all("long.word", F.lit(FINDING), group)
    name = F.col("found.name")
    return (words.withColumn("long", F.explode(long))
            .withColumn("found", F.explode(F.arrays_zip(all_of(1).alias("name"), all_of(2).alias("finding"))))
            .filter(F.col("found.finding").rlike("[0-9]"))
            .select("doc_id", "path", F.col("long.place").alias("place"), F.col("found.finding").alias("finding"),
                    F.when(name != "", F.concat(plain(name), F.lit("="))).otherwise(near(-1)).alias("before"),
                    F.when(name != "", near(-1)).otherwise(near(-2)).alias("further_before"), near(1).alias("after")))


def letter_groups(text: Column) -> Column:
    """All groups of three neighbouring letters a-z."""
    return F.regexp_extract_all(F.lower(text), F.lit("(?=([a-z]{3}))"), 1)


def with_numbers(found: DataFrame) -> DataFrame:
    """Findings with the numbers that the forest judges by."""
    around = found.select(F.explode(F.array("before", "further_before", "after")).alias("word"))
    common = (around.select(F.explode(letter_groups(F.col("word"))).alias("letters")).groupBy("letters")
              .agg(F.count("*").alias("n"))
              .agg(F.sum("n").alias("all"), F.collect_list(F.struct("letters", "n")).alias("groups"))  # 26 ** 3 groups at most
              .select(F.transform(F.filter("groups", lambda g: g["n"] >= COMMON_SHARE * F.col("all")),
                                  lambda g: g["letters"]).alias("common")))
    text = F.col("finding")
    size = F.length(text)
    groups = letter_groups(text)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    return found.crossJoin(F.broadcast(common)).select(
        *found.columns, size.cast("double").alias("length"),
        share("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])").alias("changes"),
        share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split(text, ""))) / size).alias("kinds"),
        (F.size(F.filter(groups, lambda g: F.array_contains("common", g))) / size).alias("dictionary"))


def label_by_format(found: DataFrame) -> DataFrame:
    """Findings with a ``label`` where the format tells: 1 for keys of known form or given a credential's name, 0 for plain numbers and dates."""
    named = F.concat_ws(" ", "further_before", "before").rlike("password|passwd|secret|token|apikey|credential")
    key = F.col("finding").rlike("^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{16,})$")
    number = F.col("finding").rlike("^[0-9/_+.-]+$")
    return found.withColumn("label", F.when(number, 0.0).when(key | named, 1.0)).filter("label IS NOT NULL")


def judged(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """Findings with ``score`` (0 to 1) and ``secret`` (score of at least 0.5).

    ``labelled`` has the columns of ``found`` and ``label``. Without findings
    of both labels nothing can be learned: scores are null and all findings stay.
    """
    n, kinds = labelled.agg(F.count("*"), F.count_distinct("label")).first()
    if kinds < 2:
        return found.withColumns({"score": F.lit(None).cast("double"), "secret": F.lit(True)})
    sample = labelled.filter(hash_fraction("finding", "doc_id", "place") < LABELLED_FINDINGS / n)
    hasher = FeatureHasher(inputCols=NUMBERS + WORDS, numFeatures=256, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=TREES, maxDepth=8, seed=1,
                                    probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
    model = forest.fit(hasher.transform(sample))
    score = vector_to_array("_probability")[1]
    return model.transform(hasher.transform(found)).withColumn("score", score).withColumn(
        "secret", F.col("score") >= 0.5).select(*found.columns, "score", "secret")


def secret_findings(documents: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                    text_col: str = "text", path_col: str = "source") -> DataFrame:
    """All findings of all whole texts, each with the forest's verdict.

    Returns ``doc_id``, ``path``, ``place`` (number of the word, which can hold several), ``finding_sha256``
    (credentials aren't written out again), ``length``, ``score`` and
    ``secret``. ``labelled`` holds findings with a ``label``; by default those
    whose format tells are taken. Null and empty texts have no findings; ids
    and paths may be null; a repeated document repeats its findings.
    """
    found = stored(with_numbers(stored(findings(documents, id_col, text_col, path_col).fillna("", ["path"]), "findings")), "numbers")
    return judged(found, label_by_format(found) if labelled is None else labelled).select(
        "doc_id", "path", "place", F.sha2("finding", 256).alias("finding_sha256"), F.col("length").cast("int").alias("length"),
        "score", "secret")


def run_secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    return secret_findings(read_documents(spark, folder))
