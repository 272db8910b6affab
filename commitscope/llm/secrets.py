"""Credentials in text, with false alarms removed by a random forest.

A candidate is any value that a name such as ``password`` is set to by ``=`` or ``:``, and
any other run of 12 or more letters, digits and ``+ / _ -`` with a digit in it.
The forest decides on each from its length, how often its characters change between
digits, upper and lower case, how much of it is dictionary words, the document's path,
and the words next to it.  It is trained from labelled findings.

Everything runs as DataFrame functions and Spark's own forest.  Null texts have no
candidates; a null path counts as empty.  Without labelled findings of both kinds there is no
forest, and every candidate counts as a secret.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from commitscope.llm.storage import stored

CANDIDATE = r"[A-Za-z0-9+/_\-]{12,}"
#: A credential's name with the sign that sets it.
NAMED = r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private|auth)[_\-]?key)[\w\-]*[\"'\]]* ?[:=]+>?"
VALUE = r"[\"'`]*([^\s\"'`]+)"
CHANGE = r"(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])"
NEIGHBOURS = 2
HASHED = 256
TREES, DEPTH, SEED = 30, 8, 11


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "path") -> DataFrame:
    """``id, path, word`` (its number in the text), ``value`` and the words ``before`` and ``after``."""
    words = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(path_col), F.lit("")).alias("path"),
        F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+").alias("words"),
    )
    looks = lambda word: (F.length(word) >= 12) & word.rlike("[0-9]") & word.rlike(CANDIDATE)
    at = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    follows = lambda i: at(i - 1).rlike("[:=]>?$") & F.concat_ws(" ", at(i - 2), at(i - 1)).rlike(f"{NAMED}$")
    wanted = lambda word, i: looks(word) | word.rlike(NAMED + VALUE) | follows(i)
    found = F.filter(F.transform("words", lambda word, i: F.when(wanted(word, i), i)), lambda i: i.isNotNull())
    rows = words.select("*", F.explode(found).alias("word"))
    near = F.slice("words", F.greatest(F.lit(1), F.col("word") + 1 - NEIGHBOURS), F.least(F.col("word"), F.lit(NEIGHBOURS)))
    own = F.get("words", F.col("word"))
    rows = rows.select("id", "path", "word", near.alias("before"), F.slice("words", F.col("word") + 2, F.lit(NEIGHBOURS)).alias("after"), own.alias("own"))
    set_before = F.array_join("before", " ").rlike(f"{NAMED}$")
    named = F.when(set_before, F.regexp_extract("own", VALUE, 1)).otherwise(F.regexp_extract("own", NAMED + VALUE, 1))
    rows = rows.withColumn("named", F.regexp_replace(named, "[,;.]+$", ""))
    runs = F.regexp_extract_all(F.replace("own", "named", F.lit(" ")), F.lit(f"({CANDIDATE})"))
    values = F.concat(F.filter(F.array("named"), lambda value: value != ""), F.filter(runs, lambda value: value.rlike("[0-9]")))
    rows = rows.withColumn("value", F.explode(values)).drop("named")
    lead = F.expr("substring_index(own, value, 1)")  # such as "password=" in the same word
    return rows.withColumn("before", F.concat("before", F.array(lead))).drop("own")


def _covered(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``value, known``: how many characters of each value stand in dictionary words, where any do."""
    parts = F.split(F.regexp_replace("value", r"(?<=[a-z])(?=[A-Z])", " "), r"[^A-Za-z]+")
    words = found.select("value").distinct().select("value", F.explode(parts).alias("part")).where("length(part) > 2")
    known = words.withColumn("word", F.lower("part")).join(dictionary, "word", "left_semi")
    return known.groupBy("value").agg(F.sum(F.length("part")).alias("known"))


def _numbers(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    value, tag = F.col("value"), lambda mark, words: F.transform(words, lambda w: F.concat(F.lit(mark), F.lower(F.regexp_replace(w, r"[\W_]+", ""))))
    return found.join(_covered(found, dictionary), "value", "left").withColumns({
        "size": F.length(value).cast("double"),
        "changes": F.regexp_count(value, F.lit(CHANGE)) / F.length(value),
        "digits": F.regexp_count(value, F.lit("[0-9]")) / F.length(value),
        "capitals": F.regexp_count(value, F.lit("[A-Z]")) / F.length(value),
        "signs": F.regexp_count(value, F.lit("[^A-Za-z0-9]")) / F.length(value),
        "hex": value.rlike("^[0-9a-f-]+$").cast("double"),
        "named": F.concat_ws(" ", "before").rlike(f"{NAMED} ?[\"'`]*$").cast("double"),
        "covered": F.coalesce("known", F.lit(0)) / F.length(value),
        "near": F.concat(tag("<", F.col("before")), tag(">", F.col("after")), tag("/", F.split("path", r"[/\\.]"))),
    })


def train_forest(findings: DataFrame, dictionary: DataFrame) -> tuple[PipelineModel, DataFrame] | None:
    """Fit on labelled ``findings`` (columns of ``candidates`` and ``secret``, 0 or 1).

    ``dictionary(word)`` lists common words in lower case, any number of them.
    """
    if findings.select("secret").distinct().count() < 2:
        return None
    words = stored(dictionary.select("word").distinct(), "dictionary")
    stages = [
        HashingTF(inputCol="near", outputCol="hashed", numFeatures=HASHED, binary=True),
        VectorAssembler(inputCols=["size", "changes", "digits", "capitals", "signs", "hex", "named", "covered", "hashed"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=SEED),
    ]
    rows = _numbers(findings, words).withColumn("secret", F.col("secret").cast("double"))
    return Pipeline(stages=stages).fit(rows), words


def find_secrets(found: DataFrame, forest: tuple[PipelineModel, DataFrame] | None) -> DataFrame:
    """``id, word, value, secret`` for every candidate; ``secret`` is false for false alarms."""
    if forest is None:
        return found.select("id", "word", "value", F.lit(True).alias("secret"))
    model, words = forest
    return model.transform(_numbers(found, words)).select("id", "word", "value", (F.col("prediction") == 1).alias("secret"))
