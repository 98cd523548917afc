"""Personal data and secrets replaced by keyed surrogates.

Each detected entity gets a replacement of its own kind: an e-mail address for
an e-mail address, a card number for a card number, a name of the same gender
and script for a name. The replacement depends on the entity and a secret key
alone, so the same entity reads the same in all documents, and nobody without
the key can tell which one it was. Replacements are checked against each other
and against the entities found; where two would meet, one is drawn anew, and
grows longer where its format leaves no room, as for an initial. A
surname that stands behind a title once is replaced throughout that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.common import whole
from matchday.workspace import shared_dir

_TITLES = "Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Господин|Госпожа"
_FEMALE = r"(?iu)^(Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа)(?!\p{L})"
#: An initial, or a name without the 's behind it; words such as "van der" may precede either.
_NAME = r"(?:(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|y) ){0,3}(?:\p{Lu}\.|\p{Lu}(?:\p{L}|['’-](?!s(?!\p{L}))\p{L})+)"

#: What is looked for, in this order; the first kind that fits names an entity.
ENTITIES = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "cloud_key": r"\b(?i:AKIA[0-9A-Z]{16})\b",
    "password": r"\b(?i:password)=[^\s,;]+",
    "token": r"\b[0-9a-fA-F]{32,64}\b",
    "name": rf"(?<!\p{{L}})(?iu:{_TITLES})\.? {_NAME}(?: {_NAME})*",
}
PATTERN = "|".join(ENTITIES.values())
#: Every entity holds one of these; most texts hold none and are passed over quickly.
_HINT = rf"[0-9@=]|(?iu:{_TITLES})\.? "

#: Syllables that names are made of, by script.
_SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le li lo ma me mi mo na ne no pa pe ra re ri ro sa se so ta te to va ve vi".split(),
    "cyrillic": "ба бе бо ва ве га го да де до ка ко ла ле ли ло ма ме ми мо на не но па по ра ре ри ро са се со та те то фа фе ха хо".split(),
}
#: Draws that keep an entity's length, and draws after which a kind counts as used up.
_SAME_LENGTH, _MOST_DRAWS = 2, 60
_ENDINGS = {"latin": ("na", "n"), "cyrillic": ("на", "н")}


def found_entities(text: str | Column) -> Column:
    """All entities of a text, in order; none for a missing text."""
    own = whole(text)
    return F.when(own.rlike(_HINT), F.regexp_extract_all(own, F.lit(PATTERN), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _kind(entity: Column) -> Column:
    kinds = F.when(F.lit(False), "")
    for kind, pattern in ENTITIES.items():
        kinds = kinds.when(entity.rlike(f"^(?:{pattern})$"), kind)
    return kinds.otherwise("password")


def _draw(digest: Column, at: Column) -> Column:
    """A number from 0 to 65535 out of a digest of 128 hexadecimal digits."""
    return F.conv(F.substring(digest, F.pmod(at, F.lit(32)) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _one_of(choices: str, number: Column) -> Column:
    return F.substring(F.lit(choices), number % len(choices) + 1, F.lit(1))


def _same_format(value: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Digits for digits and letters for letters in the same case; all else stays."""

    def character(c: Column, at: Column) -> Column:
        number = _draw(digest, at)
        return (
            F.when(c.rlike(r"\d"), _one_of("0123456789", number))
            .when(c.rlike(r"\p{Lu}"), _one_of(letters.upper(), number))
            .when(c.rlike(r"\p{L}"), _one_of(letters, number))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), character), "")


def _grown(value: Column, attempt: Column) -> Column:
    """The value, longer by a letter for every draw beyond the first ones."""
    return F.concat(value, F.repeat(F.lit("a"), F.greatest(attempt - _SAME_LENGTH, F.lit(0))))


def _in_case_of(model: Column, name: Column) -> Column:
    return F.when(model == F.upper(model), F.upper(name)).otherwise(F.initcap(name))


def _surname(entity: Column) -> Column:
    return F.substring_index(entity, " ", -1)


def _name(entity: Column, key: str, attempt: Column) -> Column:
    """The title stays; a family name alone is replaced as it is behind a first name."""
    parts = F.split(entity, " ")
    script = F.when(F.element_at(parts, -1).rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")

    def made(part: Column, at: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), F.lower(part)), 512)
        names = F.when(F.lit(False), "")
        for alphabet, syllables in _SYLLABLES.items():
            drawn = [F.get(F.array(*map(F.lit, syllables)), _draw(digest, F.lit(n)) % len(syllables)) for n in range(4)]
            drawn += [F.when(attempt > _SAME_LENGTH + n, F.get(F.array(*map(F.lit, syllables)), _draw(digest, F.lit(4 + n)) % len(syllables))).otherwise("") for n in range(2)]
            first = at < F.size(parts) - 1
            ending = F.when(first & entity.rlike(_FEMALE), _ENDINGS[alphabet][0]).when(first, _ENDINGS[alphabet][1]).otherwise("")
            names = names.when(script == alphabet, F.initcap(F.concat(*drawn, ending)))
        return (
            F.when((at == 0) | part.rlike(r"^\p{Ll}"), part)
            .when(part.endswith("."), F.concat(F.substring(names, F.lit(1), F.greatest(attempt - _SAME_LENGTH, F.lit(0)) + 1), F.lit(".")))
            .otherwise(_in_case_of(part, names))
        )

    return F.array_join(F.transform(parts, made), " ")


def _surrogate(entity: Column, kind: Column, key: str, attempt: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), entity), 512)
    after = lambda mark: F.substring_index(entity, mark, -1)
    host = F.sha2(F.concat_ws("|", F.lit(key), after("@")), 512)
    return (
        F.when(kind == "email", F.concat(_same_format(_grown(F.substring_index(entity, "@", 1), attempt), digest), F.lit("@"), _same_format(F.substring_index(after("@"), ".", 1), host), F.lit(".example.com")))
        .when(kind == "ip", F.concat_ws(".", *[(_draw(digest, F.lit(n)) % 254 + 1).cast("string") for n in range(4)]))
        .when(kind == "phone", F.concat(F.regexp_extract(entity, r"^(\+\d{1,3}(?=\D))?", 0), _same_format(F.regexp_replace(entity, r"^\+\d{1,3}(?=\D)", ""), digest)))
        .when(kind == "cloud_key", F.concat(F.substring(entity, 1, 4), _same_format(F.substring(entity, 5, 16), digest)))
        .when(kind == "password", F.concat(F.substring(entity, 1, 9), _same_format(_grown(F.expr("substring(entity, 10)"), attempt), digest, "abcdef")))
        .when(kind == "name", _name(entity, key, attempt))
        .otherwise(_same_format(entity, digest, "abcdef"))
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each different ``entity``: of its kind, unlike all others and unlike every entity.

    Entities that would share a surrogate, or get one that is itself an entity,
    draw again until none is left. Short ones grow longer as they do, so there
    is always room; only formats of fixed length, such as card numbers, can be
    used up, which raises an error. Kept as a checkpoint in the shared folder.
    """
    shared_dir(entities.sparkSession)
    table = entities.select("entity").distinct().withColumn("kind", _kind(F.col("entity"))).withColumn("attempt", F.lit(0)).checkpoint()
    known = table.select(F.col("entity").alias("surrogate"))
    for _ in range(_MOST_DRAWS):
        table = table.withColumn("surrogate", _surrogate(F.col("entity"), F.col("kind"), key, F.col("attempt"))).checkpoint()
        owners = table.groupBy("surrogate").agg(F.min("entity").alias("owner"), F.count("*").alias("n"))
        clashes = (
            table.join(owners.where("n > 1"), "surrogate").where("entity <> owner").select("entity")
            .union(table.join(known, "surrogate", "left_semi").select("entity"))
            .distinct().withColumn("again", F.lit(1)).checkpoint()
        )
        if clashes.isEmpty():
            return table.select("entity", "kind", "surrogate")
        table = table.join(clashes, "entity", "left").select("entity", "kind", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))
    raise RuntimeError(f"no distinct surrogates are left for {[row.kind for row in table.join(clashes, 'entity').select('kind').distinct().collect()]}")


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The table with every entity of ``text`` replaced, and the number of replacements in ``n_replaced``.

    Texts without an entity stay where they are read, and NULL stays NULL. The
    others are kept in the shared folder with what was found in them, and are
    joined there with their surrogates.
    """
    shared_dir(docs.sparkSession)
    found = docs.withColumn("found", found_entities(text))
    clean = found.where(F.size("found") == 0).drop("found").withColumn("n_replaced", F.lit(0))
    touched = found.where(F.size("found") > 0).withColumn("mention_row", F.monotonically_increasing_id()).checkpoint()
    mentions = touched.select("mention_row", F.explode(F.array_distinct("found")).alias("entity"))
    table = surrogate_table(mentions, key)
    own = (
        mentions.join(table, "entity").groupBy("mention_row")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates"))
    )
    named = F.filter("found", lambda entity: entity.rlike(f"^(?:{ENTITIES['name']})$") & ~entity.endswith("."))
    surnames = F.transform("named", _surname)
    written = F.array_distinct(F.concat(surnames, F.transform(surnames, F.upper), F.transform(surnames, F.initcap)))
    again = F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(written, "|"), F.lit(r")(?![\p{L}\p{N}])"))

    def replaced(mention: Column) -> Column:
        bearer = F.get(F.filter("named", lambda entity: F.lower(_surname(entity)) == F.lower(mention)), F.lit(0))
        # A mention that only shows once surnames are sought too has no surrogate of its own.
        rest = _same_format(mention, F.sha2(F.concat_ws("|", F.lit(key), mention), 512))
        return F.coalesce(F.element_at("surrogates", mention), _in_case_of(mention, _surname(F.element_at("surrogates", bearer))), rest)

    rebuilt = F.array_join(F.transform("gaps", lambda gap, at: F.concat(gap, F.coalesce(replaced(F.get("found", at)), F.lit("")))), "")
    changed = (
        touched.join(own, "mention_row")
        .withColumn("named", named)
        .withColumn("sought", F.when(F.size("named") > 0, again).otherwise(PATTERN))
        .withColumn("found", F.regexp_extract_all(F.col(text), F.col("sought"), F.lit(0)))
        .withColumn("gaps", F.split(F.col(text), F.col("sought")))
        .withColumn("n_replaced", F.size("found")).withColumn(text, rebuilt)
        .drop("found", "mention_row", "surrogates", "named", "sought", "gaps")
    )
    return clean.unionByName(changed)
