"""Secrets in texts: candidates by pattern, false ones removed by a forest.

Patterns find what could be a credential: long runs of letters and digits,
whatever is assigned to a credential's name, and what stands between ``:`` and
``@`` in an address.  Most long runs are numbers, addresses or identifiers.  A random forest decides
from the candidate's length, the changes between kinds of characters, how much
of it dictionary words cover, whether it is part of a path, and the words
around it.  It is trained on labelled findings: those of a review, or, for a
start, those that strict rules can tell for sure.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babeltide.llm.shared import WORD, free_name, let, numbered, stored

QUOTES = "\"'`"
#: Names that a credential is assigned to, and the signs that assign it.
OWNER = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private|secret).?key|credentials?|bearer)"
SIGN = "[=:]{1,2}>?"
GIVEN = f"{OWNER}[{QUOTES}]?{SIGN}"
LOGIN = r"://[^/:@\s]{0,400}:"

#: A web token, and a block with a private key, which spans many words.
WEB_TOKEN = r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}(?:\.[A-Za-z0-9_-]*)?"
KEY_BLOCK = r"(?s)-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY-----.*?-----END [A-Z0-9 ]{0,30}PRIVATE KEY-----"

#: A candidate within its word: the password of an address, a value assigned to
#: a credential's name, an AWS key id, or 16 letters, digits or signs of base64
#: at least, one a digit.  Short looks back come first, as they are quick.
CANDIDATE = "|".join([
    rf"(?<=:)(?<={LOGIN})[^/\s{QUOTES}]+(?=@)",
    f"(?<=[{QUOTES}])(?<={GIVEN}[{QUOTES}])[^{QUOTES}]+",
    rf"(?<=[=:>])(?<={GIVEN})[^{QUOTES},;&{{\[=:>][^{QUOTES},;&]*",
    "(?<![A-Za-z0-9])A[KS]IA[A-Z2-7]{16}(?![A-Za-z0-9])",
    f"(?<![A-Za-z0-9_.-]){WEB_TOKEN}",
    rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Za-z0-9+/_=-]{{16}})(?![A-Za-z0-9+/_-]*{OWNER}=)[A-Za-z0-9+/_=-]+",
])
#: Texts that may hold one; a name, its sign and the value may be words of their
#: own.  Signs are rarer than letters, so names are looked for from there.
SUSPECT = "|".join([
    rf"[=:](?<={OWNER}[{QUOTES}]?\s{{0,99}}[=:])", f"{LOGIN}", "A[KS]IA[A-Z2-7]{16}",
    WEB_TOKEN, "-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY-----", r"(?i:bearer)\s+[^\s]",
    "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16}",
])

#: Characters beside a candidate that are kept with it, and the pattern that
#: captures a candidate's surroundings within its word: before, itself, after.
NEAR = 60
IN_WORD = rf"(?s)(?<=(^.{{0,{NEAR}}}|.{{{NEAR}}}))({CANDIDATE})(?=(.{{0,{NEAR}}}))"
CHANGES = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
NAMES = r"(?i)token|secret|passw|api.?key|access.?key|private.?key|credential|bearer|auth"
PATH = r"://|@|^\.{0,2}/|\\|/.*/|\.(?i:html?|js|css|png|jpe?g|pdf|txt|com|org|net)\b"
#: What follows "secret:" in prose, and values that say there is none.
PLAIN = r"^(?:[A-Za-z]?[a-z]*|None|NULL|[0-9]{1,3})[.!?)]*$"
FEATURES = ["size", "changes", "digits", "coverage", "in_path", "named", "named_after", "assigned", "quoted"]


def candidates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: ``key, word_no, value``, its features, and
    ``given``: 1 where it stands in a place that only credentials have.

    A word such as a line of packed JSON may hold many candidates; each brings
    only its near surroundings along.  The dictionary is what all texts use:
    runs of three letters or more that are words of their own at least five
    times.  A block with a private key is one candidate, without ``word_no``.
    Ordinary words after "secret:" are none."""
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0))
    before = lambda w, i: F.right(F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1)), F.lit(NEAR))

    def with_name(w: Column, x: Column, i: Column) -> Column:
        """The word, after the credential's name and sign if these are the words before it."""
        name = F.regexp_replace(F.regexp_extract(before(w, i), rf"{OWNER}[{QUOTES}]?\s?(?:{SIGN})?[{QUOTES}]?$", 0), r"\s", "")
        assigned = F.right(F.get(w, i - 1), F.lit(1)).isin("=", ":", ">", *QUOTES) & name.rlike(f"{SIGN}[{QUOTES}]?$")
        bearer = F.when(F.get(w, i - 1).rlike("(?i)(?<![a-z])bearer$"), "bearer:").otherwise("")
        return F.concat(F.when(assigned | F.left(x, F.lit(1)).isin("=", ":"), name).otherwise(bearer), x)

    around = lambda w: F.filter(
        F.transform(
            w,
            lambda x, i: F.struct(
                i.alias("word_no"), F.coalesce(with_name(w, x, i), x).alias("word"), before(w, i).alias("before"),
                F.left(F.get(w, i + 1), F.lit(NEAR)).alias("after"),
            ),
        ),
        lambda s: s["word"].rlike(CANDIDATE),
    )
    suspects = df.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(SUSPECT))
    found = suspects.select("key", F.explode(let(words, around)).alias("s")).select("key", "s.*")
    part = lambda n, name: F.regexp_extract_all("word", F.lit(IN_WORD), F.lit(n)).alias(name)
    found = found.select("key", "word_no", "before", "after", part(1, "lead"), part(2, "value"), part(3, "trail"))
    found = found.select("key", "word_no", "before", "after", F.explode(F.arrays_zip("lead", "value", "trail")).alias("s"))
    blocks = suspects.select("key", F.explode(F.regexp_extract_all("text", F.lit(KEY_BLOCK), F.lit(0))).alias("value"))
    blocks = blocks.selectExpr("key", "int(null) word_no", "'' before", "'' after", "'private_key=' lead", "value", "'' trail")
    found = stored(found.select("key", "word_no", "before", "after", "s.*").unionByName(blocks), "secret_candidates")

    usual = df.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\S)[a-z]{3,}(?!\S)"), F.lit(0))).alias("run"))
    dictionary = usual.groupBy("run").count().where("count >= 5").select("run")
    runs = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("run"))
    covered = runs.join(dictionary, "run").groupBy("value").agg(F.sum(F.length("run")).alias("covered"))

    flag = lambda c: c.cast("double")
    size = F.length("value").cast("double")
    # what belongs to the value within its word, and the words before it unless something else stands between
    field = F.regexp_extract("lead", "[^,;&]*$", 0)
    name = F.concat_ws(" ", F.when(field == F.col("lead"), F.col("before")), F.concat(field, "value"))
    path = F.concat(F.regexp_extract("lead", f"[^,;{QUOTES}]*$", 0), "value", F.regexp_extract("trail", f"^[^,;{QUOTES}]*", 0))
    # of a long user name only the end is in sight
    login = F.col("lead").rlike(rf"(?:{LOGIN}|^[^/:@\s]{{{NEAR - 1}}}:)$") & F.col("trail").startswith("@")
    prose = ~login & F.col("value").rlike(PLAIN) & F.col("lead").rlike(":$") & ~F.col("lead").rlike("(?i)(?:passw(?:or)?d|passphrase|pwd):$")
    return found.join(covered, "value", "left").where(~prose).select(
        "key", "word_no", "value",
        size.alias("size"),
        (F.regexp_count("value", F.lit(CHANGES)) / size).alias("changes"),
        (F.regexp_count("value", F.lit("[0-9]")) / size).alias("digits"),
        (F.coalesce("covered", F.lit(0)) / size).alias("coverage"),
        flag(path.rlike(PATH)).alias("in_path"),
        flag(name.rlike(NAMES)).alias("named"),
        flag(F.coalesce("after", F.lit("")).rlike(NAMES)).alias("named_after"),
        flag(F.concat_ws(" ", "before", "lead").rlike(rf"[=:][\s{QUOTES}]*$") | F.col("value").rlike("[A-Za-z]=[A-Za-z0-9]")).alias("assigned"),
        flag(F.col("lead").rlike(f"[{QUOTES}]$") & F.col("trail").rlike(f"^[{QUOTES}]")).alias("quoted"),
        flag(login | F.col("lead").rlike(f"{GIVEN}[{QUOTES}]?$") | F.col("value").rlike(f"^{WEB_TOKEN}$")).alias("given"),
    )


def certain_findings(found: DataFrame) -> DataFrame:
    """Candidates that strict rules can label: 1 for those in a credential's
    place and mixed characters assigned to a credential's name, 0 for plain
    numbers, paths and dictionary words that no such name precedes.  All others
    stay unlabelled."""
    mixed = (F.col("changes") >= 0.15) & (F.col("size") >= 20)
    real = (F.col("given") == 1) | mixed & (F.col("named") == 1) & (F.col("assigned") == 1)
    false = (F.col("named") == 0) & ((F.col("digits") == 1) | (F.col("in_path") == 1) | (F.col("coverage") >= 0.5))
    return found.withColumn("secret", F.when(real, 1.0).when(false, 0.0)).where("secret is not null")


def fit(labelled: DataFrame, trees: int = 20, depth: int = 5, seed: int = 7) -> PipelineModel | float:
    """A forest from findings with features and a label ``secret`` of 0 or 1.

    Findings of one kind can't train a forest: then every candidate gets that
    label, and without any findings every candidate counts as a secret."""
    kinds = [r[0] for r in labelled.select("secret").distinct().collect()]
    if len(kinds) < 2:
        return float(kinds[0]) if kinds else 1.0
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed)
    return PipelineModel([assembled, forest.fit(assembled.transform(labelled))])


def judge(found: DataFrame, model: PipelineModel | float) -> DataFrame:
    """``found`` with ``score``, how likely each candidate is a secret."""
    if isinstance(model, float):
        return found.withColumn("score", F.lit(model))
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*found.columns, "score")


def scan(df: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Candidates of all texts with their features and ``score``.

    ``labelled`` holds reviewed findings with the features of ``candidates``;
    by default the certain ones among this table's own train the forest, and
    what stands in a credential's place is one, however few there are to learn
    from.  Null and empty texts have no candidates; repeated rows have theirs
    each."""
    found = stored(candidates(df, key, text), "secret_features")
    if labelled is not None:
        return judge(found, fit(labelled))
    return judge(found, fit(certain_findings(found))).withColumn("score", F.when(F.col("given") == 1, 1.0).otherwise(F.col("score")))


def redacted(df: DataFrame, mark: str = "[secret]", least: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with every secret in ``text`` replaced by ``mark``; no row goes.

    Secrets are matched to rows by number, so rows may share a key or lack one.
    Long runs of letters and digits are replaced wherever they stand.  Other
    secrets may be common words, and go only where a credential stands."""
    columns = df.columns
    df, row = numbered(df, "numbered_texts")
    owner, values = free_name(df, "secret_row"), free_name(df, "secret_values")
    found = scan(df, key=row, text=text).where(F.col("score") >= least)
    # longest first, so that no secret is cut by a shorter one inside it
    longest_first = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value").alias("n"), F.col("value").alias("v")))))
    of_key = found.groupBy(F.col("key").alias(owner)).agg(longest_first.alias(values))
    place = rf"(?:(?<={OWNER}[{QUOTES}]?\s{{0,99}}{SIGN}\s{{0,99}}[{QUOTES}]?)|(?<={LOGIN})|(?<=(?i:bearer)\s{{1,99}}))"
    literal = lambda v: F.concat(F.lit(r"\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    in_place = lambda v: F.concat(F.lit("(?="), literal(v), F.lit(")" + place), literal(v))
    plain_mark = F.lit(mark.replace("\\", r"\\").replace("$", r"\$"))

    def without(t: Column, s: Column) -> Column:
        everywhere = s["v"].rlike("^(?:[A-Za-z0-9+/_=-]{16,}$|eyJ.*[.]|-----BEGIN )")
        return F.when(everywhere, F.replace(t, s["v"], F.lit(mark))).otherwise(F.regexp_replace(t, in_place(s["v"]), plain_mark))

    clean: Column = F.aggregate(F.col(values), F.col(text), without)
    joined = df.join(of_key, F.col(row) == F.col(owner), "left")
    return joined.withColumn(text, F.when(F.col(values).isNull(), F.col(text)).otherwise(clean)).select(*columns)
