"""Replace personal data by consistent surrogates of the same form.

A pattern finds e-mail and IP addresses, phone and card numbers, keys and
passwords, and names after a title. Every distinct value gets one surrogate
from a keyed hash, so it is replaced alike wherever it occurs; names do so part by part. Surrogates
that meet each other or a value of the corpus are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.operators.stored import stored

#: What stands before a secret and stays: its name, in any case, and a separator, with spaces and quotes around them.
LABEL = r"""(?:(?i:password|passwd|secret|token|api[_-]?key)\\*+["']?+\h*+[=:]++>?+\h*+)++\\*+["']?+"""
#: A secret between quotes, up to the closing one.
QUOTED = "|".join(rf"(?<=[^\\]{q})(?=[^{q}\r\n]*[\p{{L}}\p{{N}}])(?:[^{q}\\\r\n]++|\\.)++(?={q})" for q in "\"'")
#: A title before a name, which stays.
TITLE = r"\b(?:Mrs|Mr|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora|Señor)\.? (?=\p{Lu}\p{Ll})"
WOMAN, MAN = r"^(?:Mrs|Ms|Frau|Madame|Señora)\b", r"^(?:Mr|Herr|Monsieur|Señor)\b"
#: What is looked for, in order of precedence where two begin at one place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<!\d)\d{3}-\d{3}-\d{4}(?!\d)|(?<![\d.])\d{3}\.\d{3}\.\d{4}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\p{L}\d])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?![\p{L}\d])",
    "secret": rf"{LABEL}(?:{QUOTED}|[^\s,;]*[\p{{L}}\p{{N}}])",
    "key": r"(?<![\p{L}\d])(?:AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36,}+|(?=[A-Fa-f]*+\d)[0-9A-Fa-f]{32,}+)(?![\p{L}\d])",
    "name": rf"{TITLE}\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?",
}
#: A text without one of these has no value and needs no closer look.
HINT = r"[0-9@]|AKIA|(?i:passw|secret|token|api[_-]?key)|Mr|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor"
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Alphabets that a letter or digit is replaced from: each keeps script and case.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзийклмнопрстуфхцчшщыэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")


#: Surrogates of given names by gender, and of family names.
NAMES = {
    "woman": "Alice Amelia Beatrice Camille Carla Clara Diana Edith Elena Emma Eva Flora Greta Hanna Helen Ida Irene Isabel "
    "Julia Karen Laura Lena Lucia Marta Monica Nadia Nora Olivia Paula Rita Rosa Sara Sofia Teresa Ursula Vera".split(),
    "man": "Adam Albert Anton Arthur Boris Bruno Carlos Conrad David Edgar Emil Erik Felix Frank George Hugo Ivan Jacob Jorge "
    "Julian Karl Leon Louis Lucas Marco Martin Max Nils Oscar Pablo Paul Peter Ralph Simon Thomas Victor".split(),
    "family": "Adler Baker Becker Blanc Brandt Carter Castro Cole Costa Dubois Engel Fischer Flores Fournier Garner Girard "
    "Hansen Harper Hoffman Jensen Keller Kramer Lambert Lopez Marin Mercier Miller Molina Morel Navarro Olsen Parker Porter "
    "Ramos Renard Richter Rivera Rossi Sanders Schulz Serrano Sutter Taylor Torres Turner Vidal Vogel Walker Weber Winter".split(),
}


def role_of(match: Column, part: Column, i: Column, parts: Column) -> Column:
    """Which list a part of a name belongs to, by title and place; null for anything but a name.

    After a title without gender, a last "a" marks a woman's name. A single name counts as a family's.
    """
    woman = match.rlike(WOMAN) | (~match.rlike(MAN) & part.endswith("a"))
    given = F.when(woman, "woman").otherwise("man")
    return F.when(match.rlike(f"^{TITLE}"), F.when((F.size(parts) > 1) & (i == 0), given).otherwise("family"))


def kind_of(value: Column) -> Column:
    """The first kind whose pattern fits the whole value; what needs context is a secret."""
    kind = F.when(F.lit(False), "")
    for name in ("email", "ip", "phone", "ssn", "card", "key"):
        kind = kind.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("secret")


def surrogate(value: Column, kind: Column, key: str, attempt: Column) -> Column:
    """A value of the same kind, length, script and case, drawn by a keyed hash.

    Separators, a phone's country code, a card's first digit, a key's ``AKIA`` or ``ghp_`` and an
    e-mail's last label stay, and addresses that differ only in case do so afterwards.
    Numbers in an IP address stay below 256. Names in Latin script come from ``NAMES``,
    joined by hyphens where single ones are taken.
    """
    same = F.when(kind == "email", F.lower(value)).otherwise(value)
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, same, attempt), 256)
    keep = (
        F.when(kind == "phone", F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-]))?", 0))
        .when(kind == "card", F.substring(value, 1, 1))
        .when(value.startswith("AKIA"), "AKIA")
        .when((kind == "key") & value.startswith("gh"), F.substring(value, 1, 4))
        .otherwise("")
    )
    tail = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]*$", 0)).otherwise("")
    middle = F.substring(value, F.length(keep) + 1, F.length(value) - F.length(keep) - F.length(tail))
    hexadecimal = (kind == "key") & value.rlike("^[0-9A-Fa-f]+$")
    capitals = value.rlike("[A-F]") & ~value.rlike("[a-f]")

    def letter(char: Column, i: Column) -> Column:
        draw = F.xxhash64(seed, i)
        digit = F.substring(F.lit("0123456789abcdef"), (F.pmod(draw, F.lit(16)) + 1).cast("int"), 1)
        out = F.when(hexadecimal, F.when(capitals | char.rlike("[A-F]"), F.upper(digit)).otherwise(digit))
        for alphabet in ALPHABETS:
            pick = (F.pmod(draw, F.lit(len(alphabet))) + 1).cast("int")
            out = out.when(F.instr(F.lit(alphabet), char) > 0, F.substring(F.lit(alphabet), pick, 1))
        return out.when(char.rlike(r"\p{Ll}"), F.substring(F.lit(ALPHABETS[1]), (F.pmod(draw, F.lit(26)) + 1).cast("int"), 1)).otherwise(char)

    drawn = F.array_join(F.transform(F.split(middle, ""), letter), "")
    address = F.concat_ws(".", *((F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)))
    out = F.when(kind == "ip", address)
    for role, names in NAMES.items():
        pick = lambda i: F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64(seed, i), F.lit(len(names))) + 1).cast("int"))
        name = F.array_join(F.transform(F.sequence(F.lit(0), attempt), pick), "-")
        out = out.when((kind == role) & value.rlike(r"^\p{IsLatin}+$"), name)
    return out.otherwise(F.concat(keep, drawn, tail))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``value``: no two alike, and none a value itself.

    ``role`` is the list that a name's part belongs to, and null for other values.

    A surrogate that is taken is drawn again with the next attempt number.
    The smallest value keeps a contested one. A value too short to have a free
    surrogate gets a longer one from the sixth attempt on.
    """
    roles = values.groupBy("value").agg(F.max("role").alias("role"))
    known = stored(roles.select("value", F.coalesce("role", kind_of(F.col("value"))).alias("kind")), "entities")
    open_, done, attempt = known, None, 0
    while True:
        drawn = surrogate(F.col("value"), F.col("kind"), key, F.lit(attempt))
        if attempt > 5:
            longer = F.concat(drawn, F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), "value", F.lit(attempt)), 256), 1, attempt))
            drawn = F.when(F.col("kind").isin(*NAMES) & F.col("value").rlike(r"^\p{IsLatin}+$"), drawn).otherwise(longer)
        tried = open_.select("value", "kind", drawn.alias("surrogate"))
        taken = known.select(F.col("value").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("surrogate"))
        first = tried.groupBy("surrogate").agg(F.min("value").alias("value"))
        won = stored(first.join(taken, "surrogate", "left_anti").select("value", "surrogate"), "surrogates")
        done = won if done is None else done.union(won)
        open_ = stored(open_.join(won, "value", "left_anti"), "contested")
        if open_.isEmpty():
            return done
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, all other columns as they are.

    Repeated rows stay repeated. Null and empty texts, and texts without
    personal data, stay as they are. ``key`` decides the surrogates: keep it
    secret, and use it again to have the same ones.
    """
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    marked = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(found, F.array().cast("array<string>")).alias("found"))
    holders = stored(
        marked.where(F.size("found") > 0).select("row", "found", F.sha2("row.text", 256).alias("digest")), "personal_data"
    )
    before = rf"^(?:{LABEL}|{TITLE})"
    value = lambda match: F.regexp_replace(match, before, "")
    # The parts of a name are replaced one by one, so that a family name alone follows the full one.
    parts = lambda match: F.when(match.rlike(f"^{TITLE}"), F.split(value(match), " ")).otherwise(F.array(value(match)))
    named = lambda match: F.transform(
        parts(match), lambda part, i: F.struct(part.alias("value"), role_of(match, part, i, parts(match)).alias("role"))
    )
    mentions = holders.select("digest", F.explode(F.array_distinct(F.flatten(F.transform("found", named)))).alias("part"))
    mentions = mentions.groupBy("digest", "part.value").agg(F.max("part.role").alias("role"))
    table = surrogate_table(mentions, key)
    # Texts are told apart by digest, so copies share one map and doc_id may be null or repeated.
    maps = mentions.join(table, "value").groupBy("digest").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates")
    )
    between = F.split("row.text", ENTITY, -1)
    label = lambda match: F.regexp_extract(match, before, 0)
    drawn = lambda match: F.array_join(F.transform(parts(match), lambda part: F.col("surrogates")[part]), " ")
    instead = F.concat(F.transform("found", lambda m: F.concat(label(m), drawn(m))), F.array(F.lit("")))
    text = F.array_join(F.zip_with(between, instead, lambda a, b: F.concat(a, b)), "")
    replaced = holders.join(maps, "digest").select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    )
    return docs.where(~F.coalesce(F.size(found) > 0, F.lit(False))).union(replaced)
