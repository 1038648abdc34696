r"""Replacing personal data with surrogates of the same kind.

Every distinct value found anywhere in the corpus gets one surrogate, drawn
with a secret key, so that the same person or account stays recognisable as
the same across documents.  A surrogate keeps the kind and format of what it
stands for: the gender and script of a name, the separators and length of a
number, the case of a token.  Draws are checked against each other and against
all original values; those that collide are drawn again, so different values
never end up as one.

All work is done with SQL functions.  The corpus is matched against one
pattern; only documents with a match are joined with surrogates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
             r"|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
             r"|(?<![\p{L}\p{N}.-])\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![\p{L}\p{N}]|[.-]\d)",
    "secret": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,128}(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}})(?:{FEMALE_TITLES}|{MALE_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?+",
}
ANY = "|".join(PATTERNS.values())
CAPITALISED = r"(?<!\p{L})\p{Lu}\p{Ll}+(?!\p{L})"
SAME_LENGTH = 4  # attempts that keep a value's length

# Given names and name syllables, for each script.
GIVEN = {
    ("female", "latin"): "Ada Berta Clara Dora Edith Flora Greta Hanna Irma Julia Klara Lena Marta Nora Olga Paula".split(),
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jakob Konrad Leo Martin Nils Oskar Paul".split(),
    ("female", "cyrillic"): "Алла Вера Галина Дарья Елена Зоя Инна Лидия".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Иван Кирилл Лев".split(),
}
SYLLABLES = {"latin": "ba del fin gar hol ker lan mor nel por ras sel tam vin wes zor".split(),
             "cyrillic": "бар вел гор дан жар зел кор лин мор нев пол рос сав тар фом чер".split()}


def _byte(digest: Column, i: int | Column) -> Column:
    """The ``i``-th of the digest's 32 bytes as a number, starting again at its end."""
    at = (F.lit(i) if isinstance(i, int) else i) % 32
    return F.conv(F.substring(digest, at * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number % len(values) + 1)


def _same_classes(value: Column, digest: Column, letters: str) -> Column:
    """``value`` with every digit and every small letter replaced by another of its kind."""
    def change(c: Column, i: Column) -> Column:
        number = _byte(digest, i)
        return (F.when(c.between("0", "9"), (number % 10).cast("string"))
                .when(c.rlike(r"^\p{L}$"), F.substring(F.lit(letters), number % len(letters) + 1, F.lit(1))).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), change), "")


def _with_check_digit(digits: Column) -> Column:
    """``digits`` with the last one set so that the Luhn sum ends in zero."""
    body = F.reverse(F.expr("substring(drawn, 1, length(drawn) - 1)"))
    doubled = F.transform(F.split(body, ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x))
    return F.concat(F.reverse(body), ((10 - total % 10) % 10).cast("string"))


def _is_card(digits: Column) -> Column:
    """Whether the Luhn sum of ``digits`` ends in zero, as that of every card number does."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def draw_surrogates(values: DataFrame, key: str, attempt: int) -> DataFrame:
    """``values`` (kind, value) with a ``surrogate`` that depends on the key, the value and the attempt."""
    def digest(*parts) -> Column:
        return F.sha2(F.concat_ws("\n", F.lit(key), *parts, F.lit(attempt)), 256)

    whole = digest("kind", "value")
    # Short numbers and addresses may run out of surrogates of their length, so late attempts add a digit each.
    longer = F.concat(F.lit(""), *((_byte(whole, i) % 10).cast("string") for i in range(attempt - SAME_LENGTH)))
    domain = F.substring_index("value", "@", -1)
    ending = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    host = F.substring(domain, F.lit(1), F.length(domain) - F.length(ending))
    mail = F.concat(_same_classes(F.substring_index("value", "@", 1), whole, "abcdefghijklmnopqrstuvwxyz"), longer, F.lit("@"),
                    _same_classes(host, F.sha2(F.concat_ws("\n", F.lit(key), host), 256), "abcdefghijklmnopqrstuvwxyz"), ending)
    first = F.substring("value", 1, 1)
    drawn = F.concat(first, _same_classes(F.expr("substring(value, 2)"), whole, "abcdef"), longer)
    surrogate = (F.when(F.col("kind") == "email", mail)
                 .when(F.col("kind") == "address", F.concat_ws(".", *((_byte(whole, i) % 254 + 1).cast("string") for i in range(4))))
                 .when(F.col("kind") == "card", _with_check_digit(F.col("drawn")))
                 .when(F.col("kind") == "phone", F.col("drawn"))
                 .when(F.col("kind") == "secret", _same_classes(F.col("value"), whole, "abcdef")))
    for script, syllables in SYLLABLES.items():
        # Every further attempt adds a syllable, so there are always enough names.
        more = [_pick(syllables, _byte(whole, i + 2)) for i in range(attempt)]
        family = F.initcap(F.concat(*(_pick(syllables, _byte(whole, i)) for i in range(2)), *more))
        surrogate = surrogate.when(F.col("kind") == f"family {script}", family)
        for gender in ("female", "male"):
            given = F.concat(_pick(GIVEN[gender, script], _byte(whole, 0)), *more)
            surrogate = surrogate.when(F.col("kind") == f"{gender} {script}", given)
    return values.withColumn("drawn", drawn).withColumn("surrogate", surrogate).drop("drawn")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each of the distinct ``values`` (kind, value), never shared and never an original value."""
    originals = values.select("kind", F.lower("value").alias("taken"))
    settled, open_values, attempt = None, values, 0
    while True:
        drawn = stored(draw_surrogates(open_values, key, attempt), "drawn-surrogates")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        taken = originals if settled is None else originals.unionByName(
            settled.select("kind", F.lower("surrogate").alias("taken")))
        good = first.withColumn("taken", F.lower("surrogate")).join(taken, ["kind", "taken"], "left_anti").drop("taken")
        good = stored(good.select("kind", "value", "surrogate"), "surrogates")
        settled = good if settled is None else settled.unionByName(good)
        open_values = drawn.drop("surrogate").join(good, ["kind", "value"], "left_anti")
        if not open_values.head(1):
            return settled
        attempt += 1


def _kind(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _values(entity: Column, kind: Column) -> Column:
    """What of an entity is looked up: the words of a name, the bare digits of a number, else all of it in lower case."""
    words = F.slice(F.split(entity, " "), 2, 2)
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(entity.rlike(f"^(?:{FEMALE_TITLES})[. ]"), "female").otherwise("male")
    names = F.transform(words, lambda w, i: F.struct(
        F.concat_ws(" ", F.when(i == F.size(words) - 1, "family").otherwise(gender), script).alias("kind"), w.alias("value")))
    bare = F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", "")).otherwise(F.lower(entity))
    return F.when(kind == "name", names).otherwise(F.array(F.struct(kind.alias("kind"), bare.alias("value"))))


def _in_format(entity: Column, surrogate: Column) -> Column:
    """The surrogate's digits with the entity's separators; surplus digits follow at the end."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    filled = F.aggregate(F.split(entity, ""), start, lambda done, c: F.when(
        c.between("0", "9"), F.struct(F.concat(done["text"], F.substring(surrogate, done["next"], F.lit(1))).alias("text"),
                                      (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))))
    return F.concat(filled["text"], F.substring(surrogate, filled["next"], F.length(surrogate)))


def replacements(entities: DataFrame, key: str) -> DataFrame:
    """What stands for each of the distinct ``entities`` (entity) that are personal data: entity, replacement."""
    typed = entities.withColumn("kind", _kind(F.col("entity")))
    typed = stored(typed.where((F.col("kind") != "card") | _is_card(F.regexp_replace("entity", r"\D", ""))), "entities")
    parts = typed.select("entity", F.col("kind").alias("entity_kind"),
                         F.posexplode(_values(F.col("entity"), F.col("kind"))).alias("at", "part")).select(
        "entity", "entity_kind", "at", "part.*")
    surrogates = assign_surrogates(stored(parts.select("kind", "value").distinct(), "values"), key)
    joined = (parts.join(surrogates, ["kind", "value"]).groupBy("entity", "entity_kind")
              .agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "surrogate")))["surrogate"], " ").alias("new")))
    entity, new = F.col("entity"), F.col("new")
    shown = (F.when(F.col("entity_kind").isin("phone", "card"), _in_format(entity, new))
             .when(F.col("entity_kind") == "name", F.concat_ws(" ", F.substring_index(entity, " ", 1), new))
             .when(entity == F.upper(entity), F.upper(new)).otherwise(new))
    return joined.select("entity", shown.alias("replacement"))


def _names(entity: Column, replacement: Column) -> Column:
    """The names after a title, each with its surrogate; an empty list for other entities."""
    name, new = (F.slice(F.split(x, " "), 2, 2) for x in (entity, replacement))
    pairs = F.transform(name, lambda w, i: F.struct(w.alias("name"), F.get(new, i).alias("new")))
    return F.when(entity.rlike(f"^(?:{PATTERNS['name']})$"), pairs).otherwise(F.slice(pairs, 1, 0))


def _named_again(text: Column, names: Column) -> Column:
    """``text`` with the surrogate for every capitalised word that is one of ``names``."""
    words = F.regexp_extract_all(text, F.lit(CAPITALISED), F.lit(0))

    def known(word: Column) -> Column:
        return F.coalesce(F.get(F.filter(names, lambda n: n["name"] == word), F.lit(0))["new"], word)
    again = F.array_join(F.transform(F.split(text, CAPITALISED, -1), lambda rest, i: F.when(i == 0, rest).otherwise(
        F.concat(known(F.get(words, i - 1)), rest))), "")
    return F.when(F.size(names) > 0, again).otherwise(text)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text) with surrogates in ``text``, and ``n_replaced``.

    Finds e-mail and IP addresses, phone and card numbers, hexadecimal secrets
    and names after a title, which are then also replaced where they stand
    without one in the same text.  ``n_replaced`` doesn't count those.  Everything else in a text stays as it is; null
    texts stay null.  Repeated rows stay repeated and get the same surrogates.
    An empty table gives an empty result.  Whoever has ``key`` and a list of
    candidates can test them against surrogates, so keep it secret.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    plain = docs.select("doc_id", "text").where(F.coalesce(F.size(found), F.lit(0)) <= 0)
    touched = stored(docs.select("doc_id", "text", found.alias("found"), F.monotonically_increasing_id().alias("row"))
                     .where(F.size("found") > 0), "texts-with-entities")
    uses = touched.select("row", F.posexplode("found").alias("at", "entity"))
    new = stored(replacements(uses.select("entity").distinct(), key), "replacements")
    # Long numbers that are no cards have no replacement and stay.
    shown = F.coalesce("replacement", "entity")
    lists = (uses.join(new, "entity", "left").groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("at", shown.alias("shown"))))["shown"].alias("new"), F.count("replacement").alias("n_replaced"),
                  F.array_sort(F.flatten(F.collect_set(F.when(F.col("replacement").isNotNull(), _names(F.col("entity"), F.col("replacement")))))).alias("names")))
    pieces = F.transform(F.split("text", ANY, -1), lambda piece, i: F.concat(
        F.when(i == 0, "").otherwise(F.get("new", i - 1)), _named_again(piece, F.col("names"))))
    replaced = touched.join(lists, "row").select("doc_id", F.array_join(pieces, "").alias("text"), "n_replaced")
    return plain.withColumn("n_replaced", F.lit(0).cast("long")).unionByName(replaced)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with surrogates for personal data.

    The key is the session's setting ``questrank.surrogates.key``; a fixed one is used where none is set.
    """
    key = spark.conf.get("questrank.surrogates.key", "change this key")
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)
