"""Find leaked credentials: candidate strings, filtered by a random forest trained on labelled findings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.scratch import saved

#: A candidate: 16 or more characters of keys and encoded values.
CHARACTERS = "A-Za-z0-9+/_-"
CANDIDATE = rf"(?<![{CHARACTERS}])[{CHARACTERS}]{{16,}}"

#: A name at the end of what stands before a candidate, as in key=, "key":" or &key=.
KEY = r"(?<![A-Za-z0-9_-])([A-Za-z_][A-Za-z0-9_-]*+)[^A-Za-z0-9,;&=:]*+[=:][^A-Za-z0-9,;&]*+$"

#: Also a candidate, of any length and characters: what is assigned to a name like these. It ends at its quote or,
#: without one, at white space, a quote or the next name.
SECRET = r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]*(?i:passw|passphrase|pwd|secret|token|credential|api_?-?key|access_?-?key|private_?-?key)[A-Za-z0-9_-]*+)"
ASSIGN = SECRET + r"[\x22'\\\]]*+[\x20\x09-\x0D]*+(?:[=:]>?|:=)"
VALUE = r"(?:\\?\x22([^\x22]++)|'([^']++)|((?:(?![&,;][\x22']?[A-Za-z_][A-Za-z0-9_-]*+[\x22']?[=:])[^\x22'\s])++))"

#: White space within a quoted value of such a name, one match for each; it must have a closing quote in its line.
SPACED = {quote: rf"({ASSIGN}[\x20\x09]*+\\?{quote}[^{quote}\s]*+|(?!^)\G[^{quote}\s]*+)[\x20\x09](?=[^{quote}\r\n]*+{quote})" for quote in (r"\x22", "'")}

NUMBERS = ["length", "digits", "capitals", "transitions", "different", "coverage", "depth"]
NAMES = ["before", "key", "after", "folder"]


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate with its surroundings: `doc_id`, `word_at`, `part_at`, `candidate`, `before`, `key`, `after`, `path`.

    `word_at` numbers the words of the text from 0, `part_at` the candidates of a word, values of secret names last. `key` is the name directly
    before the candidate in its own word, as in key=value; `before` and `after` are the nearest other words with a letter.
    A quoted value of a secret name is one word, also if it is a phrase.
    """
    joined = F.col(text)
    for spaced in SPACED.values():
        joined = F.regexp_replace(joined, F.lit(spaced), F.lit("$1\0"))
    joined = F.when(F.col(text).rlike(f"{ASSIGN}[\\x20\\x09]*+\\\\?[\\x22']"), joined).otherwise(F.col(text))
    words = docs.where(F.col(text).rlike(f"{CANDIDATE}|{ASSIGN}")).select(
        F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"), F.split(joined, r"[\x20\x09-\x0D]+").alias("words")
    )
    last = lambda i, n: F.when(i >= n, F.get("words", i - n)).otherwise("")
    name = lambda i: F.when(last(i, 1).rlike("[=:]>?$"), F.regexp_extract(F.concat_ws(" ", last(i, 2), last(i, 1)), f"{ASSIGN}$", 0)).otherwise("")
    numbered = F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"), name(i).alias("name")))
    hits = F.filter(numbered, lambda x: (x["name"] != "") | x["word"].rlike(f"{CANDIDATE}|{ASSIGN}"))
    near = lambda a, b: F.lower(F.array_join(F.expr(f"slice(words, greatest(1, at + {a}), greatest(0, at + {b} - greatest(1, at + {a})))"), " "))
    parts = lambda group: F.regexp_extract_all("word", F.lit(rf"\G((?s:.*?))({CANDIDATE})"), F.lit(group))
    given = lambda group: F.regexp_extract_all(F.concat("name", "word"), F.lit(ASSIGN + VALUE), F.lit(group))
    lead = lambda i: F.concat(F.when(i > 0, F.get("found", i - 1)).otherwise(""), F.get("between", i))
    part = lambda candidate, key: F.struct(candidate.alias("candidate"), F.lower(key).alias("key"))
    values = F.transform("names", lambda k, i: part(F.concat(*[F.get(f"value{n}", i) for n in (2, 3, 4)]), k))
    return (
        words.withColumn("hit", F.explode(hits))
        .select("doc_id", "path", "words", F.col("hit.at").alias("at"), "hit.word", "hit.name")
        .select(
            "doc_id",
            F.col("at").alias("word_at"),
            F.regexp_extract(near(-1, 1), r"([a-z_]+)[^a-z_]*$", 1).alias("before"),
            F.regexp_extract(near(2, 4), r"^[^a-z_]*([a-z_]+)", 1).alias("after"),
            "path",
            parts(1).alias("between"),
            parts(2).alias("found"),
            given(1).alias("names"),
            *[given(n).alias(f"value{n}") for n in (2, 3, 4)],
        )
        .withColumn("values", F.filter(values, lambda v: ~F.array_contains("found", v["candidate"])))
        .withColumn("found", F.transform("found", lambda c, i: part(c, F.regexp_extract(lead(i), KEY, 1))))
        .select("doc_id", "word_at", "before", "after", "path", F.posexplode(F.concat("found", "values")).alias("part_at", "part"))
        .select("doc_id", "word_at", "part_at", F.translate("part.candidate", "\0", " ").alias("candidate"), "before", "part.key", "after", "path")
    )


def describe_candidates(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add what the forest looks at. `dictionary` has ordinary words in the column `word`.

    `transitions` counts changes between digits, capitals, small letters and other characters; `coverage` is
    the share of the candidate that is made of dictionary words; `depth` and `folder` come from its path.
    """
    length = F.length("candidate")
    rows = candidates.withColumns(
        {
            "length": length.cast("double"),
            "digits": F.regexp_count("candidate", F.lit("[0-9]")) / length,
            "capitals": F.regexp_count("candidate", F.lit("[A-Z]")) / length,
            "transitions": (F.regexp_count("candidate", F.lit("[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+")) - 1) / length,
            "different": F.size(F.array_distinct(F.split("candidate", ""))) / length,
            "depth": F.coalesce(F.size(F.split("path", "/")), F.lit(0)).cast("double"),
            "folder": F.coalesce(F.element_at(F.split("path", "/"), 1), F.lit("")),
        }
    )
    parts = candidates.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("([a-z]{3,})"))).alias("word"))
    known = dictionary.select(F.lower("word").alias("word")).distinct()
    covered = parts.join(known, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("__covered"))
    return rows.join(covered, "candidate", "left").withColumn("coverage", F.coalesce("__covered", F.lit(0)) / length).drop("__covered")


def train_filter(findings: DataFrame, dictionary: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """A random forest on labelled findings: the columns of `find_candidates` and `is_secret` (0 or 1). None if there are none."""
    rows = describe_candidates(findings.where("is_secret IS NOT NULL"), dictionary).withColumn("label", F.col("is_secret").cast("double"))
    hasher = FeatureHasher(inputCols=[*NUMBERS, *NAMES], outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.3", seed=7)
    labelled = saved(rows.na.fill("", NAMES).select("label", *NUMBERS, *NAMES))
    return None if labelled.isEmpty() else Pipeline(stages=[hasher, forest]).fit(labelled)


def scan_secrets(
    docs: DataFrame,
    findings: DataFrame,
    dictionary: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Every candidate of `docs` with its `score` and whether it `is_secret`.

    Returns `doc_id`, `word_at`, `part_at`, `masked` (its first four characters and its length), `key`, `score`, `is_secret`. The forest is
    trained on `findings`, which should hold both labels; without any, `score` and `is_secret` are null. Null and empty texts have no candidates, so
    an empty table has none; a null path counts as an empty one; rows that repeat are reported as often. Other columns are ignored.
    """
    model = train_filter(findings, dictionary)
    found = saved(find_candidates(docs, doc_id, text, path))
    described = describe_candidates(found, dictionary).na.fill("", NAMES)
    scored = model.transform(described) if model else described
    score = vector_to_array("probability")[1] if model else F.lit(None).cast("double")
    masked = F.concat(F.substring("candidate", 1, 4), F.lit("*"), F.length("candidate").cast("string"))
    return scored.select("doc_id", "word_at", "part_at", masked.alias("masked"), "key", score.alias("score"), (score >= threshold).alias("is_secret"))
