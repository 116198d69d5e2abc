"""Replace personal data and secrets in texts by surrogates that look the same and mean nobody.

A surrogate follows from the entity and a secret key, so an entity has the same one wherever it occurs, also where
it is written differently: a number with other separators, an address with capitals, a person with another title.
Within a text, a name's parts stand for the person, with a title or without. A surrogate keeps the kind and the format: a card number has its network's first digit and a valid check digit, a name has the
title, gender and script of the one it replaces. All distinct entities of the corpus draw their surrogates
together; where two draw the same, or one draws an entity that occurs in the texts, one of them draws again.

Everything is built from SQL functions. Only texts that hold an entity, and only their entities, are joined.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.llm.storage import materialise, table

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What is found, in this order where several fit.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "secret": r"""(?<=\b(?i:password|passwd|pwd|token|secret|api_key)\s{0,2}[=:]\s{0,2}["']?)(?=[A-Za-z_-]*\d)[\w-]{8,}""",
    "ip": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)",
    "phone": r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[2-9]\d{1,2}(?:[ .-]\d{2,4}){3,4})(?!\w)",
    "card": r"(?<!\w)(?:\d{13,16}|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": r"(?<!\w)(?:(?:Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Señora|Señor)\.? \p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}"
            r"|(?:Господин|Госпожа|господин|госпожа) [А-ЯЁ][а-яё]+(?: [А-ЯЁ][а-яё]+){0,2}|(?:นางสาว|นาง|นาย) ?[฀-๿]+(?: [฀-๿]+)?)",
}
ENTITY = "|".join(KINDS.values())
#: Every entity has a digit, an @ or one of these, which are much faster to look for.
SIGNS = ("AKIA", "ASIA", "Mr", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Señor", "осподин", "оспожа", "นา")
TITLE = r"^(นางสาว ?|นาง ?|นาย ?|\p{L}+\.? )"
FEMALE = r"^(Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа|госпожа|นาง)"
#: Given names by script and gender, and family names by script (Russian ones by gender, too).
GIVEN = {
    ("latin", "f"): "Alma Bianca Carla Diana Elena Flora Greta Hanna Irene Julia Klara Laura Marta Nina Olivia Paula",
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Kurt Leo Martin Noah Oscar Paul",
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Ирина Мария Ольга",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Иван Максим Олег",
    ("thai", "f"): "กานดา ดวงใจ นภา พรทิพย์ มาลี รัตนา วันดี สุดา",
    ("thai", "m"): "กิตติ ชาติ ณรงค์ ธนา ประเสริฐ มานะ วิชัย สมชาย",
}
FAMILY = {
    ("latin", "f"): "Arnold Berger Castell Dorn Ebert Fontan Garner Holm Imhof Jansen Keller Lorenz Marin Norden Orton Perrin",
    ("latin", "m"): "Arnold Berger Castell Dorn Ebert Fontan Garner Holm Imhof Jansen Keller Lorenz Marin Norden Orton Perrin",
    ("cyrillic", "f"): "Белова Волкова Громова Зайцева Крылова Лебедева Морозова Соколова",
    ("cyrillic", "m"): "Белов Волков Громов Зайцев Крылов Лебедев Морозов Соколов",
    ("thai", "f"): "แก้วดี ทองคำ บุญมา ใจงาม ศรีสุข แสงทอง รุ่งเรือง วงศ์ไทย",
    ("thai", "m"): "แก้วดี ทองคำ บุญมา ใจงาม ศรีสุข แสงทอง รุ่งเรือง วงศ์ไทย",
}


def may_hold(text: Column) -> Column:
    return reduce(Column.__or__, (text.contains(sign) for sign in SIGNS), text.rlike("[0-9@]"))


def kind_of(entity: Column) -> Column:
    return F.coalesce(*(F.when(entity.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in KINDS.items() if kind != "secret"), F.lit("secret"))


def number(digest: Column, at: int | Column, below: int | Column) -> Column:
    """A number below ``below`` from four hex digits of the digest."""
    start = F.lit(at) if isinstance(at, int) else at
    return F.pmod(F.conv(F.substring(digest, start * 4 % 240 + 1, F.lit(4)), 16, 10).cast("int"), F.lit(below) if isinstance(below, int) else below)


def alike(entity: Column, digest: Column, fixed: int | Column = 0) -> Column:
    """Other characters of the same classes: digits, capitals and small letters (hex digits stay hex digits); the
    first ``fixed`` characters and all punctuation stay."""
    small = F.when(entity.rlike("^[0-9a-f]+$"), 6).otherwise(26)
    capital = F.when(entity.rlike("^[0-9A-F]+$"), 6).otherwise(26)

    def other(c: Column, i: Column) -> Column:
        def shifted(first: str, size: int | Column) -> Column:
            return F.char(F.ascii(F.lit(first)) + number(digest, i, size))

        return (F.when(i < fixed, c).when(c.rlike("[0-9]"), shifted("0", 10)).when(c.rlike("[A-Z]"), shifted("A", capital))
                .when(c.rlike("[a-z]"), shifted("a", small)).otherwise(c))

    return F.array_join(F.transform(F.split(entity, ""), other), "")


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that a card number's check digit makes a multiple of ten."""

    def weighed(c: Column, i: Column) -> Column:
        d = c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return d - F.when(d > 9, 9).otherwise(0)

    plain = F.reverse(F.split(F.regexp_replace(digits, r"\D", ""), ""))
    return F.aggregate(F.transform(plain, weighed), F.lit(0), lambda a, d: a + d)


def with_check_digit(digits: Column) -> Column:
    """The same number with the last digit that makes it valid."""
    start = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return F.concat(start, F.pmod(-luhn_sum(F.concat(start, F.lit("0"))), F.lit(10)).cast("string"))


def other_name(entity: Column, digest: Column, attempt: int) -> Column:
    """The title, and a name of the same gender, script and number of parts; later attempts have further parts."""
    title = F.regexp_extract(entity, TITLE, 1)
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").when(entity.rlike(r"\p{IsThai}"), "thai").otherwise("latin")
    gender = F.when(entity.rlike(FEMALE), "f").otherwise("m")

    def pick(names: dict[tuple[str, str], str], at: int) -> Column:
        lists = F.create_map(*(x for (s, g), own in names.items() for x in (F.lit(s + g), F.array(*map(F.lit, own.split())))))
        own = lists[F.concat(script, gender)]
        return F.element_at(own, number(digest, at, F.size(own)) + 1)

    family = F.concat_ws("-", *(pick(FAMILY, 1 + i) for i in range(1 + attempt)))
    several = F.size(F.split(F.regexp_replace(entity, TITLE, ""), " ")) > 1
    return F.concat(title, F.when(several, F.concat(pick(GIVEN, 0), F.lit(" "), family)).otherwise(family))


def surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """What the entity draws at this attempt."""
    seed = F.concat(F.lit(f"{key}/{attempt}/"), kind, F.lit("/"), entity)
    digest = F.concat(*(F.sha2(F.concat(seed, F.lit(f"/{i}")), 256) for i in range(4)))
    prefix = F.length(F.regexp_extract(entity, r"^(\+?1(?=[ .(-])|\+\d+)?\D*", 0))
    local = F.regexp_extract(entity, "^[^@]+", 0)
    domain = F.element_at(F.array(*map(F.lit, ("example.com", "example.net", "example.org"))), number(digest, 59, 3) + 1)
    host = F.concat(*(number(digest, 58 - i, 1000).cast("string") for i in range(1 + min(attempt, 8))))  # later attempts have more to choose from
    network = F.lit("10") if attempt == 0 else (number(digest, 3, 16) + 240).cast("string")  # reserved, like 10
    return (F.when(kind == "email", F.concat(alike(local, digest), F.lit("@mail"), host, F.lit("."), domain))
            .when(kind == "access_key", alike(entity, digest, 4))
            .when(kind == "ip", F.concat_ws(".", network, *(number(digest, i, 256).cast("string") for i in range(3))))
            .when(kind == "phone", alike(entity, digest, prefix))
            .when(kind == "card", with_check_digit(alike(entity, digest, 1)))
            .when(kind == "name", other_name(entity, digest, attempt))
            .otherwise(alike(entity, digest)))


def normalised(kind: Column, entity: Column) -> Column:
    """One way to write an entity, the same for all ways that occur. No two kinds have one in common."""
    digits = F.regexp_replace(entity, r"\D", "")
    country = F.regexp_extract(entity, r"^\+[2-9]\d+", 0)
    phone = F.when(country != "", F.concat(country, F.lit(" "), F.substring(digits, F.length(country), F.length(digits)))).otherwise(
        F.concat(F.lit("+1 "), F.right(digits, F.lit(10))))
    person = F.concat(F.when(entity.rlike(FEMALE), "Mrs. ").otherwise("Mr. "), F.regexp_replace(entity, TITLE, ""))
    return F.when(kind == "email", F.lower(entity)).when(kind == "phone", phone).when(kind == "card", digits).when(kind == "name", person).otherwise(entity)


def as_written(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate of a normalised entity in the format of this mention; a name without its title."""
    digits = F.regexp_replace(entity, r"\D", "")
    own = F.split(F.right(F.regexp_replace(surrogate, r"\D", ""), F.length(digits)), "")
    number = F.array_join(F.zip_with(F.split(entity, r"\d", -1), F.concat(own, F.array(F.lit(""))), lambda between, digit: F.concat(between, digit)), "")
    local = F.zip_with(F.split(F.substring_index(entity, "@", 1), ""), F.split(F.substring_index(surrogate, "@", 1), ""),
                       lambda old, new: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new))
    email = F.concat(F.array_join(local, ""), F.lit("@"), F.substring_index(surrogate, "@", -1))
    return F.when(kind == "email", email).when(kind.isin("phone", "card"), number).when(kind == "name", F.regexp_replace(surrogate, TITLE, "")).otherwise(surrogate)


def of_text(mentions: DataFrame) -> DataFrame:
    """For each text_key of ``mentions`` (text_key, kind, entity, surrogate) what to replace: a map ``surrogates``, and
    ``names``, a pattern of the people's names and their parts without a title, or null.

    A part that several people share stands for the one with the longer name, of the title's gender if it has one.
    """
    bare, words = F.regexp_replace("entity", TITLE, ""), F.split("surrogate", " ")
    parts = F.split(bare, " ")

    def part(old: Column, new: Column) -> Column:
        return F.struct(old.alias("old"), new.alias("new"), F.col("entity").rlike(FEMALE).alias("female"))

    each = F.transform(parts, lambda p, i: part(p, F.when(i + 1 < F.size(parts), words[0]).otherwise(F.element_at(words, -1))))
    person = F.when(F.col("kind") == "name", F.struct((-F.size(parts)).alias("order"), bare.alias("bare"), F.concat(F.array(part(bare, F.col("surrogate"))), each).alias("parts")))
    grouped = mentions.withColumn("person", person).groupBy("text_key").agg(
        F.collect_list(F.struct("kind", "entity", "surrogate")).alias("found"), F.array_sort(F.collect_set("person")).alias("people"))
    grouped = grouped.withColumn("parts", F.flatten(F.transform("people", lambda p: p["parts"])))

    def titled(m: Column) -> Column:
        own = F.filter("parts", lambda p: (p["old"] == F.regexp_replace(m["entity"], TITLE, "")) & (p["female"] == m["entity"].rlike(FEMALE)))
        return F.concat(F.regexp_extract(m["entity"], TITLE, 1), own[0]["new"])

    entities = F.transform("found", lambda m: F.struct(m["entity"].alias("old"), F.when(m["kind"] == "name", titled(m)).otherwise(m["surrogate"]).alias("new")))
    # in reverse order a name comes before its own beginning
    untitled = F.reverse(F.array_sort(F.array_except(F.transform("parts", lambda p: p["old"]), F.transform("found", lambda m: m["entity"]))))
    grouped = grouped.withColumn("untitled", untitled)
    others = F.transform("untitled", lambda name: F.struct(name.alias("old"), F.filter("parts", lambda p: p["old"] == name)[0]["new"].alias("new")))
    letter = r"[\p{L}\p{M}\p{N}_]"
    names = F.when(F.size("untitled") > 0, F.concat(F.lit(f"(?<!{letter})(?:"), F.array_join("untitled", "|"), F.lit(f")(?!{letter})")))
    return grouped.select("text_key", F.map_from_entries(F.concat(entities, others)).alias("surrogates"), names.alias("names"))


def draw(spark: SparkSession, entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for distinct entities (entity, kind): no surrogate twice, and none that is an entity itself.

    Raises ValueError if ten attempts in a row place nothing: some kind then has more entities than surrogates.
    """
    open_, done, attempt, left, in_vain = entities, [], 0, None, 0
    known = entities.select(F.col("entity").alias("surrogate"))
    while True:
        drawn = open_.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), key, attempt))
        taken = reduce(DataFrame.unionByName, [known, *(d.select("surrogate") for d in done)]).withColumn("taken", F.lit(True))
        first = drawn.groupBy("surrogate").agg(F.min("entity").alias("first"))
        free = first.join(taken.distinct(), "surrogate", "left").where(F.col("taken").isNull()).select("first")
        drawn = materialise(spark, drawn.join(free, F.col("entity") == F.col("first"), "left"), "surrogates")
        done.append(drawn.where(F.col("first").isNotNull()).select("entity", "surrogate"))
        open_ = drawn.where(F.col("first").isNull()).select("entity", "kind")
        before, left = left, open_.count()
        if not left:
            return reduce(DataFrame.unionByName, done)
        in_vain = in_vain + 1 if left == before else 0
        if in_vain == 10:
            raise ValueError(f"no surrogates left for {left} entities")
        attempt += 1


def pseudonymise(spark: SparkSession, documents: DataFrame, key: str | None = None) -> DataFrame:
    """``documents`` with every entity in ``text`` replaced by its surrogate; all other columns stay.

    The same ``key`` gives the same surrogates again, where no collision made one draw another; without one a
    random key is used and forgotten. Texts without an entity, null and empty ones stay as they are. Repeated
    rows are kept and get equal surrogates.
    """
    key = key or secrets.token_hex(16)
    held = F.coalesce(may_hold(F.col("text")) & F.col("text").rlike(ENTITY), F.lit(False))
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    text_key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("text_key")
    touched = materialise(spark, documents.where(held), "texts-with-entities")
    mentions = materialise(spark, touched.select(text_key, F.array_distinct(found).alias("entities")).distinct(), "mentions")
    mentions = mentions.select("text_key", F.explode("entities").alias("entity"))
    entities = mentions.select("entity").distinct().select("entity", kind_of(F.col("entity")).alias("kind"))
    # 16 digits are a card even if mistyped; shorter numbers only with a valid check digit
    valid = (F.col("kind") != "card") | (F.length("entity") >= 16) | (luhn_sum(F.col("entity")) % 10 == 0)
    entities = materialise(spark, entities.where(valid).withColumn("normal", normalised(F.col("kind"), F.col("entity"))), "entities")
    drawn = draw(spark, entities.select(F.col("normal").alias("entity"), "kind").distinct(), key).withColumnRenamed("entity", "normal")
    surrogates = entities.join(drawn, "normal").select("kind", "entity", as_written(F.col("kind"), F.col("entity"), F.col("surrogate")).alias("surrogate"))
    by_text = of_text(mentions.join(surrogates, "entity"))

    text = F.col("row")["text"]
    pattern = F.concat_ws("|", F.lit(ENTITY), "names")
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    replaced = F.array_join(F.zip_with(between, found, lambda plain, entity: F.concat(plain, F.coalesce(F.col("surrogates")[entity], entity, F.lit("")))), "")
    changed = touched.select(F.struct("*").alias("row"), text_key).join(by_text, "text_key", "left").select(
        *((F.when(F.col("surrogates").isNull(), text).otherwise(replaced) if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns))
    return documents.where(~held).unionByName(changed)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with surrogates in place of personal data and secrets."""
    return pseudonymise(spark, table(spark, data_dir, "documents"))
