"""How good the matching of customer records is, and a model of the staff's verdicts on possible duplicates."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.functions.keys import folded_key, phone_key
from kassaflow.functions.names import in_other_script, latin_letters
from kassaflow.operators.sequence import materialize
from kassaflow.plans.identity import with_match

FIELDS = ("first_name", "last_name", "email", "phone")
# Two first names so different that any name is at least three typos away from one of them.
UNRELATED_NAMES = ("Bartholomew", "Zhuldyzkyz")
_FAR = 5  # insertions, deletions and replacements; a swap of neighbours counts as two
_PREFIX = 5

SAME_PERSON = {"swapped": True, "typo": True, "script": True, "new_phone": True, "new_email": True,
               "namesake": False, "relative": False}


def _unused_phone_start(customers: DataFrame) -> str:
    """Five digits with which no customer's phone key starts; at most 100,000 are looked through."""
    used = {r[0] for r in customers.select(F.substring(phone_key("phone"), 1, _PREFIX)).distinct().collect()}
    free = next((start for start in (f"{n:0{_PREFIX}d}" for n in range(10 ** _PREFIX)) if start not in used), None)
    if free is None:
        raise ValueError("customers use phone numbers of every range, so none can be made up for the test")
    return free


def changed_copies(customers: DataFrame) -> DataFrame:
    """``kind, one, other`` for every complete customer record and kind of change in ``SAME_PERSON``.

    ``other`` is a copy of the record: 'swapped' has first and last name exchanged, 'typo' lacks the last letter of the
    last name, 'script' has both names in the other script, 'new_phone' and 'new_email' have a contact that no customer
    has, 'namesake' has two such, and 'relative' has an unrelated first name.
    """
    complete = customers.where(" and ".join(f"length({c}) > 0" for c in FIELDS))
    number = F.pmod(F.xxhash64("customer_id"), F.lit(10 ** (10 - _PREFIX))).cast("string")
    phone = F.concat(F.lit(f"+7 {_unused_phone_start(customers)}"), F.lpad(number, 10 - _PREFIX, "0"))
    email = F.concat(F.lit("n"), F.md5(F.concat_ws("|", "customer_id", "email")), F.lit("@new.example"))
    far = F.levenshtein(latin_letters("first_name"), latin_letters(F.lit(UNRELATED_NAMES[0]))) >= _FAR
    changes = {
        "swapped": {"first_name": F.col("last_name"), "last_name": F.col("first_name")},
        "typo": {"last_name": F.regexp_replace("last_name", r"(?s)\p{L}(?=\P{L}*\z)", "")},
        "script": {c: in_other_script(F.col(c)) for c in ("first_name", "last_name")},
        "new_phone": {"phone": phone},
        "new_email": {"email": email},
        "namesake": {"phone": phone, "email": email},
        "relative": {"first_name": F.when(far, UNRELATED_NAMES[0]).otherwise(UNRELATED_NAMES[1])},
    }
    copies = F.array(*[F.struct(F.lit(kind).alias("kind"), F.struct(
        *[changed.get(c, F.col(c)).alias(c) for c in FIELDS]).alias("other")) for kind, changed in changes.items()])
    return complete.select(F.struct(*FIELDS).alias("one"), F.explode(copies).alias("copy")).select(
        "copy.kind", "one", "copy.other")


def customer_match_quality(customers: DataFrame) -> DataFrame:
    """``kind, same_person, pairs, matched, precision, recall`` of the matching rule on ``changed_copies``.

    Precision is the same-person share of all matched pairs, recall the matched share of all same-person pairs; both
    are over all kinds, and NULL where there is nothing to divide by. Each record is tested by itself, without a join.
    Testing costs far more than reading, so records are dealt evenly, however few files hold them.
    """
    spark = customers.sparkSession
    kinds = spark.createDataFrame(list(SAME_PERSON.items()), "kind string, same_person boolean")
    tested = with_match(changed_copies(customers.repartition("customer_id")), "one", "other", "match").groupBy("kind").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("match").alias("matched"))
    counts = materialize(kinds.join(tested, "kind", "left").fillna(0, ["pairs", "matched"]), "match_counts")
    same = F.sum(F.when(F.col("same_person"), F.col("matched")))
    shares = counts.agg(F.try_divide(same, F.sum("matched")).alias("precision"),
                        F.try_divide(same, F.sum(F.when(F.col("same_person"), F.col("pairs")))).alias("recall"))
    return counts.select("*", shares.select("precision").scalar().alias("precision"),
                         shares.select("recall").scalar().alias("recall"))


FOLDS = 5
PAIR_FEATURES = ["first", "last", "both_names", "name_unknown", "turned", "email", "local_part", "phone", "both_contacts",
                 "other_email", "other_phone", "no_contact_in_common", "email_and_first", "phone_and_first",
                 "contact_and_names", "contact_and_last"]


def _likeness(a: Column, b: Column) -> Column:
    """1 for equal texts, less for each typo, 0.9 for an initial of the other; 0.5 where one is unknown."""
    longest = F.greatest(F.length(a), F.length(b))
    initial = (F.least(F.length(a), F.length(b)) == 1) & (F.substring(a, 1, 1) == F.substring(b, 1, 1)) & (longest > 1)
    return (F.when(a.isNull() | b.isNull(), 0.5).when(initial, 0.9)
             .otherwise(1 - F.levenshtein(a, b) / longest))


def pair_features(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``PAIR_FEATURES``, which stay the same when a pair's two records are exchanged."""
    keys = {}
    for side in "ab":
        keys |= {f"first_{side}": latin_letters(f"first_name_{side}"), f"last_{side}": latin_letters(f"last_name_{side}"),
                 f"mail_{side}": folded_key(f"email_{side}"), f"call_{side}": phone_key(f"phone_{side}")}
    # Written once: the features refer to each key many times.
    keyed = materialize(pairs.select("*", *[F.nullif(F.trim(key), F.lit("")).alias(f"__{name}")
                                            for name, key in keys.items()]), "pair_keys")
    local = [F.nullif(latin_letters(F.substring_index(F.col(f"__mail_{side}"), "@", 1), keep_digits=True), F.lit("")) for side in "ab"]
    both = [_likeness(F.col(f"__{x}_a"), F.col(f"__{y}_b")) for x, y in
            (("first", "first"), ("last", "last"), ("first", "last"), ("last", "first"))]
    compared = keyed.select("*", F.array(*both).alias("__names"), F.coalesce(_likeness(*local), F.lit(0.5)).alias("__local"))
    straight, turned = F.col("__names")[0] + F.col("__names")[1], F.col("__names")[2] + F.col("__names")[3]
    is_turned = turned > straight
    unknown = F.greatest(*[F.col(f"__{part}_{side}").isNull().cast("double") for part in ("first", "last") for side in "ab"])
    features = compared.withColumns({
        "first": F.when(is_turned, turned / 2).otherwise(F.col("__names")[0]),
        "last": F.when(is_turned, turned / 2).otherwise(F.col("__names")[1]),
        "name_unknown": unknown, "turned": is_turned.cast("double"),
        "email": F.coalesce((F.col("__mail_a") == F.col("__mail_b")).cast("double"), F.lit(0.0)),
        "phone": F.coalesce((F.col("__call_a") == F.col("__call_b")).cast("double"), F.lit(0.0)),
        "other_email": F.coalesce((F.col("__mail_a") != F.col("__mail_b")).cast("double"), F.lit(0.0)),
        "other_phone": F.coalesce((F.col("__call_a") != F.col("__call_b")).cast("double"), F.lit(0.0)),
        "local_part": F.col("__local")})
    contact = F.greatest("email", "phone")
    return features.withColumns({
        "both_names": F.col("first") * F.col("last"), "both_contacts": F.col("email") * F.col("phone"),
        "no_contact_in_common": F.col("other_email") * F.col("other_phone"),
        "email_and_first": F.col("email") * F.col("first"), "phone_and_first": F.col("phone") * F.col("first"),
        "contact_and_names": contact * F.col("first") * F.col("last"), "contact_and_last": contact * F.col("last"),
    }).drop(*[c for c in features.columns if c.startswith("__")])


def _fit(decided: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=PAIR_FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", maxIter=60, regParam=0.002)]).fit(decided)


def duplicate_review_scores(pairs: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """``pair_id, same_person, chance, rule_matches`` for each reviewed pair, and the model for later pairs.

    ``chance`` that both records are one person comes from a model of the verdicts on other pairs: pairs are dealt into
    ``FOLDS`` parts, each scored by a model of the rest. NULL and empty fields are unknown and equal nothing. Without
    any verdict every chance is 0.5 and there is no model. Apply the model to ``pair_features`` of new pairs.
    """
    sides = [F.struct(*[F.col(f"{c}_{side}").alias(c) for c in FIELDS]).alias(f"__{side}") for side in "ab"]
    judged = materialize(with_match(pairs.select("*", *sides), "__a", "__b", "rule_matches").drop("__a", "__b"), "judged_pairs")
    scored = materialize(pair_features(judged).select(
        "pair_id", "same_person", *PAIR_FEATURES, "rule_matches",
        F.col("same_person").cast("double").alias("label"), F.pmod(F.xxhash64("pair_id"), F.lit(FOLDS)).alias("fold")), "pairs")
    decided = scored.where("label is not null")
    parts = []
    for fold in range(FOLDS):
        others, own = decided.where(F.col("fold") != fold), scored.where(F.col("fold") == fold)
        chance = F.lit(0.5)
        if not others.isEmpty():
            own, chance = _fit(others).transform(own), vector_to_array("probability")[1]
        parts.append(own.select("pair_id", "same_person", chance.alias("chance"), "rule_matches"))
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.union(part)
    return scores, None if decided.isEmpty() else _fit(decided)


def review_quality(scores: DataFrame) -> DataFrame:
    """``method, precision, recall, wrong`` over the decided pairs, for the fixed rule and the learned chances."""
    decided = scores.where("same_person is not null").select("same_person", F.explode(F.create_map(
        F.lit("rule"), F.col("rule_matches"), F.lit("learned"), F.col("chance") >= 0.5)).alias("method", "called"))
    right = F.count_if(F.col("called") & F.col("same_person"))
    return decided.groupBy("method").agg(
        F.try_divide(right, F.count_if("called")).alias("precision"),
        F.try_divide(right, F.count_if("same_person")).alias("recall"),
        F.count_if(F.col("called") != F.col("same_person")).alias("wrong"))
