"""Secret scan: candidate strings filtered by a random forest trained on labelled findings.

Candidates are assigned values, mixed strings and long ones.  The forest sees their
length, how often neighbouring characters change kind, how much of them common
words cover, the path they were found under and the words around them, and
learns from reviewed findings which are false alarms.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import scratch_dir

LONG_WORD = 16
_BREAKS = r"""\s"'`,;()<>\[\]{}"""
# Base64 text with its padding, a word, or a single sign.
WORD = (rf"""[A-Za-z0-9_\-+/.]{{{LONG_WORD},}}+={{1,2}}(?!["'`]?[^{_BREAKS}])"""
        rf"""|[\p{{L}}\p{{M}}\p{{N}}_\-+/.]++|[^{_BREAKS}]""")
MIXED = r"\p{L}.*[0-9]|[0-9].*\p{L}|\p{Ll}\p{Lu}"
DICTIONARY_WORDS = 200
TREES = 40
CONTEXT = ["path", "before", "before_that", "after"]
SHAPE = ["length", "kind_changes", "digit_share", "letter_kinds", "word_cover"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str = "source") -> DataFrame:
    """doc_id, path, position, candidate and the words around it, for every candidate in a text.

    Texts are cut at white space, quotes, brackets, commas and semicolons; every
    other sign but ``_-+/.`` is a word of its own, and so is ``=`` except at the end of
    long base64 text.  A candidate is any word right after ``=`` or ``:``, any word
    with letters and digits or with a capital after a small letter, and any word
    of ``LONG_WORD`` characters; that leaves out the plain words of running text.
    Null texts have none; a missing neighbour or path is an empty string.
    """
    words = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
        F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0)).alias("words"))
    near = lambda step: F.lower(F.coalesce(F.get("words", F.col("position") + step), F.lit("")))
    return (
        words.select("doc_id", "path", "words", F.posexplode("words").alias("position", "candidate"))
        .where(F.col("candidate").rlike(r"[\p{L}\p{N}]"))
        .where((F.length("candidate") >= LONG_WORD) | near(-1).isin("=", ":") | F.col("candidate").rlike(MIXED))
        .select("doc_id", "path", "position", "candidate", near(-1).alias("before"),
                near(-2).alias("before_that"), near(1).alias("after"))
    )


def common_words(docs: DataFrame, text_col: str = "text", words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four letters and more in all texts."""
    parts = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word"))
    counted = parts.where(F.length("word") >= 4).groupBy("word").count()
    return [row["word"] for row in counted.orderBy(F.desc("count"), "word").limit(words).collect()]


def describe(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the numbers that describe each candidate's shape."""
    text, length = F.col("candidate"), F.length("candidate").cast("double")
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c")
    known = "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) or "(?!)"
    return candidates.withColumns({
        "length": length,
        "kind_changes": (F.length(kinds) - 1) / length,
        "digit_share": 1 - without("[0-9]") / length,
        "letter_kinds": F.length(F.array_join(F.array_distinct(F.split(F.lower(text), "")), "")) / length,
        "word_cover": 1 - without(f"(?i){known}") / length,
    })


def fit_secret_filter(findings: DataFrame, dictionary: list[str], trees: int = TREES, seed: int = 11) -> PipelineModel:
    """Train on reviewed findings: the columns of ``find_candidates`` and ``label`` (1 for a real secret).

    The described findings are written to the shared checkpoint folder first,
    since the forest reads them many times.
    """
    rows = describe(findings.where("label in (0, 1)"), dictionary).withColumn("label", F.col("label").cast("double"))
    folder = scratch_dir(findings.sparkSession, "secret_findings")
    rows.write.parquet(folder)
    rows = findings.sparkSession.read.parquet(folder)
    return Pipeline(stages=[
        FeatureHasher(inputCols=CONTEXT, outputCol="context", numFeatures=256),
        VectorAssembler(inputCols=[*SHAPE, "context"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, featureSubsetStrategy="onethird"),
    ]).fit(rows)


def judge_candidates(candidates: DataFrame, model: PipelineModel, dictionary: list[str]) -> DataFrame:
    """Each row of ``find_candidates`` with its score and whether it is taken for a secret."""
    scored = model.transform(describe(candidates, dictionary))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "position", "candidate", score.alias("score"), (score >= 0.5).alias("is_secret"))


def scan_secrets(docs: DataFrame, model: PipelineModel, dictionary: list[str], id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every document, judged; an empty table, null and empty texts have none."""
    return judge_candidates(find_candidates(docs, id_col, text_col, path_col), model, dictionary)
