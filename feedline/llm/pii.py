"""Personal data replaced by surrogates.

Each detected entity gets a made-up one of its own type, with the same format,
script and, for given names, gender.  A surrogate is derived from a key and
the entity, so an entity has the same surrogate wherever it occurs, and nobody
without the key can find the way back.

Two entities must not share a surrogate, and a surrogate must not be an entity
that really occurs.  So the distinct entities of the corpus are checked: of
those that collide all but one try again, until none do.  Given names need no
check, since the key rotates a list of names.  Only the entities that needed
another try have to be looked up when the texts are rewritten; the others'
surrogates are computed in place.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import settle

#: Given names by (gender, script); detection and surrogates both use them.
GIVEN_NAMES = {
    ("female", "Latin"): ["Alice", "Anna", "Camille", "Carmen", "Claire", "Emma", "Greta", "Hannah", "Ines", "Julia",
                          "Laura", "Lucia", "Maria", "Marie", "Mary", "Monika", "Nora", "Sarah", "Sofia", "Susan"],
    ("male", "Latin"): ["Antonio", "Carlos", "David", "Felix", "Hans", "James", "Jean", "John", "Jorge", "Jürgen",
                        "Louis", "Lukas", "Michael", "Miguel", "Paul", "Peter", "Pierre", "Robert", "Thomas", "William"],
    ("female", "Cyrillic"): ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    ("male", "Cyrillic"): ["Алексей", "Андрей", "Борис", "Иван", "Михаил", "Николай", "Павел", "Сергей"],
}
TITLES = ["Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
#: Syllables for invented surnames.
SYLLABLES = {
    "Latin": ["bar", "del", "fin", "gor", "hal", "ker", "lin", "mar", "nor", "pel", "ran", "sol", "tam", "ver", "wen", "zan"],
    "Cyrillic": ["бар", "вел", "гор", "дол", "кал", "лин", "мар", "нор", "пел", "ран", "сол", "там", "фин", "хар", "чер", "шан"],
}
_NAMES = "|".join(n for names in GIVEN_NAMES.values() for n in names)
#: What an entity of each type looks like.  Each pattern is tried only where no word is under way, and starts with
#: what is cheapest to rule out.
PATTERNS = {
    "email": r"(?<![.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?=\d)(?<!\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"(?=[+(\d])(?<!\+)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "number": r"(?=\d)(?<!\.)(?:\d{3}-\d{2}-\d{4}|\d{13,19}|\d{4}[ -]\d{4,6}[ -]\d{4,5}(?:[ -]\d{1,4})?)(?!\d)",
    "secret": r"(?=[a-f]*\d)[0-9a-f]{32,}+(?![0-9A-Za-z])",
    "assigned_secret": r"(?<=\")(?<=(?:token|secret|password|api_key) = \")[^\"\s]++",
    "given_name": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_NAMES})(?= \p{{Lu}}\p{{Ll}})",
    "surname": rf"(?=\p{{Lu}})(?<= )(?<=(?<!\p{{L}})(?:{_NAMES}|(?:{'|'.join(TITLES)})\.?) )\p{{Lu}}\p{{Ll}}+",
}
ENTITY = rf"(?<!\w)(?:{'|'.join(PATTERNS.values())})"


def _type(entity: Column) -> Column:
    """Type of an entity that stands alone, told by its form."""
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    return (F.when(entity.contains("@"), "email")
            .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
            .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$") | (entity.rlike(r"^\d[\d -]+$") & (digits >= 13)), "number")
            .when(entity.rlike(r"^[+(\d][\d ().+-]+$"), "phone")
            .when(entity.rlike(rf"^({_NAMES})$"), "given_name")
            .when(entity.rlike(r"^\p{Lu}\p{Ll}+$"), "surname")
            .otherwise("secret"))


def _hash(key: str, entity: Column, attempt: Column, salt) -> Column:
    """Not negative; without the key nobody can compute it."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\x00", F.lit(key), entity, attempt.cast("string"), salt), 256), 1, 15),
                  16, 10).cast("long")


def _same_format(key: str, entity: Column, attempt: Column, fixed: str) -> Column:
    """Other digits for digits and other letters for letters, of the same case; what ``fixed`` matches stays."""
    kept = F.regexp_extract(entity, fixed, 0)
    body = F.substr(entity, F.lit(1), F.length(entity) - F.length(kept)) if fixed.endswith("$") else F.substr(
        entity, F.length(kept) + 1)
    lower, upper, hexadecimal = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", entity.rlike("^[0-9a-f]+$")

    def other(c: Column, i: Column) -> Column:
        n = _hash(key, entity, attempt, i.cast("string"))
        pick = lambda letters: F.substr(F.lit(letters), (n % len(letters) + 1).cast("int"), F.lit(1))
        return (F.when(c.rlike("[0-9]"), pick("0123456789")).when(c.rlike(r"\p{Lu}"), pick(upper))
                .when(hexadecimal & c.rlike("[a-f]"), pick("abcdef")).when(c.rlike(r"\p{L}"), pick(lower)).otherwise(c))

    new = F.array_join(F.transform(F.split(body, ""), other), "")
    return F.concat(new, kept) if fixed.endswith("$") else F.concat(kept, new)


def surrogate(key: str, entity: Column, attempt: Column) -> Column:
    """The surrogate of an entity on its ``attempt``-th try, from 0."""
    kind = _type(entity)
    octet = lambda i, low: (_hash(key, entity, attempt, F.lit(str(i))) % (224 - low) + low).cast("string")
    surname = {script: F.initcap(F.concat(*(F.element_at(
        F.array(*map(F.lit, parts)), (_hash(key, entity, attempt, F.lit(str(i))) % len(parts) + 1).cast("int"))
        for i in range(4)))) for script, parts in SYLLABLES.items()}
    given = F.lit(None).cast("string")
    for names in GIVEN_NAMES.values():
        shift = _hash(key, F.lit(names[0]), F.lit(0), F.lit("names")) % (len(names) - 1) + 1
        listed = F.array(*map(F.lit, names))
        given = F.coalesce(given, F.get(listed, F.nullif(
            F.array_position(listed, entity), F.lit(0)) - 1 + shift - F.when(
            F.array_position(listed, entity) - 1 + shift >= len(names), len(names)).otherwise(0)))
    return (F.when(kind == "ip", F.concat_ws(".", octet(1, 1), octet(2, 0), octet(3, 0), octet(4, 1)))
            .when(kind == "given_name", given)
            .when(kind == "surname", F.when(entity.rlike(r"\p{IsCyrillic}"), surname["Cyrillic"]).otherwise(surname["Latin"]))
            .when(kind == "email", _same_format(key, entity, attempt, r"\.[A-Za-z0-9-]+$"))
            .when(kind == "phone", _same_format(key, entity, attempt, r"^\+\d{1,3}"))
            .otherwise(_same_format(key, entity, attempt, "^")))


def _retries(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``attempt`` of those distinct entities whose first surrogate collides."""
    real = settle(entities.distinct().where(_type(F.col("entity")) != "given_name"), "entities")
    tries = real.select("entity", F.lit(0).alias("attempt"))
    while True:
        named = tries.withColumn("surrogate", surrogate(key, F.col("entity"), F.col("attempt")))
        claims = named.groupBy("surrogate").agg(F.count(F.lit(1)).alias("n"), F.min("entity").alias("first"))
        taken = claims.join(real.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")), "surrogate", "left")
        clash = taken.where("n > 1 or real")
        again = F.col("real") | (F.col("first") != F.col("entity"))
        tries = settle(named.join(clash, "surrogate", "left").select(
            "entity", (F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int")).alias("attempt"),
            F.coalesce(again, F.lit(False)).alias("again")), "surrogate_tries")
        if tries.where("again").isEmpty():
            return tries.where("attempt > 0").select("entity", "attempt")
        tries = tries.drop("again")


def replace_private_data(docs: DataFrame, key: str | None = None, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with surrogates in its texts, and the column ``n_private``: how many entities were replaced.

    ``key`` makes surrogates repeatable across runs; by default each run has
    its own.  Null texts stay null with 0 entities.  Rows may repeat an id or
    lack one.
    """
    key = secrets.token_hex(16) if key is None else key
    text = F.col(text_column)
    found = settle(docs.select(F.col(id_column).alias("id"), F.explode(F.array_distinct(
        F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))).alias("entity")), "entity_finds")
    retries = settle(found.join(_retries(found.select("entity"), key), "entity").groupBy("id").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("_attempts")), "surrogate_retries")
    out = docs.join(retries, docs[id_column].eqNullSafe(retries["id"]), "left").drop(retries["id"])
    attempt = lambda e: F.coalesce(F.try_element_at("_attempts", e), F.lit(0))
    gaps, entities = F.split(text, ENTITY), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    parts = out.withColumns({"_gaps": gaps, "_entities": entities})
    new = F.array_join(F.flatten(F.transform("_gaps", lambda gap, i: F.array(
        gap, F.coalesce(surrogate(key, F.get("_entities", i), attempt(F.get("_entities", i))), F.lit(""))))), "")
    return parts.withColumns({
        text_column: F.when(F.size("_entities") > 0, new).otherwise(text),
        "n_private": F.coalesce(F.greatest(F.size("_entities"), F.lit(0)), F.lit(0)).cast("long"),
    }).drop("_gaps", "_entities", "_attempts")
