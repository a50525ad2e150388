"""Finding leaked keys and tokens, with a random forest that sorts out false alarms."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import context, placed_matches, text_blocks

# Runs that may be a key: 16 characters or more with a digit or a sign between letters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+"
FOR_SECRET = "token|secret|passw|api.?key|access.?key|auth|bearer|credential|private"
AGAINST_SECRET = "commit|sha|md5|hash|digest|checksum|etag|revision|uuid|build|isbn|example|sample"
AGAINST_PATH = "test|example|sample|fixture|doc|mock"
# Words that show up in names, addresses and identifiers, but not in random keys.
DICTIONARY = ("account address application archive article build cache category client code common config content data date default document "
              "download example file final first function group home html http image index info item last license library link list local "
              "main message model module name news number object online order page part path photo post product project public report request "
              "review sample search section server service session site source static store string system table test text time title type "
              "update user value version video view page world www").split()
FEATURES = ("size", "letter_digit", "digit_letter", "case_changes", "repeats", "signs", "hex_only", "dictionary", "path_against", "words_for", "words_against")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every run of a text that may be a key: the document's id and path under
    ``id`` and ``path``, ``start`` and ``end`` in code points, ``found``, and up to
    40 characters ``before`` and ``after``. Null and empty texts have none."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"))
    rows = rows.withColumn("matches", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).where(F.size("matches") > 0)
    rows = rows.withColumn("gaps", F.split("text", CANDIDATE)).withColumn("placed", placed_matches("matches", "gaps")).withColumn("blocks", text_blocks("text"))
    before, after = context("blocks", F.col("placed"))
    return rows.withColumn("placed", F.explode("placed")).select("id", "path", "placed.*", before.alias("before"), after.alias("after"))


def with_features(candidates: DataFrame) -> DataFrame:
    """Candidates with what the forest looks at: length, changes between kinds of
    characters, how much of it is dictionary words, its path and nearby words."""
    found, size = F.col("found"), F.length("found")

    def share(pattern: str) -> Column:
        return F.regexp_count(found, F.lit(pattern)) / size
    near = F.lower(F.concat_ws(" ", "before", "after"))
    return candidates.withColumns({
        "size": size.cast("double"), "letter_digit": share("[A-Za-z](?=[0-9])"), "digit_letter": share("[0-9](?=[A-Za-z])"),
        "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"), "repeats": share(r"(.)(?=\1)"), "signs": share("[+/_=-]"),
        "hex_only": found.rlike("^[0-9a-f]+$").cast("double"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(found), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / size,
        "path_against": F.lower("path").rlike(AGAINST_PATH).cast("double"),
        "words_for": near.rlike(FOR_SECRET).cast("double"), "words_against": near.rlike(AGAINST_SECRET).cast("double"),
    })


def train_filter(findings: DataFrame, most_findings: int = 50_000, trees: int = 40, seed: int = 3) -> RandomForestClassificationModel:
    """A random forest fitted on labelled findings: candidates as
    ``find_candidates`` gives them, with ``secret`` true or false. Uses at most
    ``most_findings`` of them, drawn by hash; unlabelled ones don't count."""
    labelled = findings.where("secret is not null").orderBy(F.xxhash64(F.lit(seed), "found", "before")).limit(most_findings)
    rows = _assembled(labelled).select("features", F.col("secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, subsamplingRate=0.8).fit(rows)


def scan_secrets(docs: DataFrame, model: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", least_score: float = 0.5) -> DataFrame:
    """Every candidate of the documents with the forest's ``score`` (0 to 1) and
    the verdict in ``secret``; also the document's id under its own name,
    ``start`` and ``end``. Repeated rows give their findings again."""
    scored = model.transform(_assembled(find_candidates(docs, id_col, text_col, path_col)))
    score = vector_to_array("probability")[1]
    return scored.select(F.col("id").alias(id_col), "start", "end", score.alias("score"), (score >= least_score).alias("secret"))


def _assembled(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(candidates))
