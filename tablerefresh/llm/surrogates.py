"""Replace personal data by surrogates of the same kind and form.

A surrogate is a keyed permutation of its original: letters become letters,
digits digits, vowels vowels, and separators stay, so an address, number or
name keeps its type, script, case and length.  A permutation gives two
originals two surrogates and one original the same surrogate everywhere,
without a table of replacements; ``surrogate_collisions`` checks that.  None
leaves an original as it is.  Common names become other names of the same
gender and script.  Each part of a name has a surrogate of its own, so 'Dr. Anna
Klein', 'Dr. Klein' and a plain 'Klein' in the same text still name one person.
Only whoever holds the key can tell which original belongs to a surrogate.

All of it is built-in expressions: one map over the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common names by script and gender; each becomes another one of its own line.
GIVEN_NAMES = (
    "Agnes Alice Amelia Anna Barbara Beatrice Carla Caroline Catherine Charlotte Claire Clara Diana Elena Elisabeth "
    "Emily Emma Eva Francesca Helen Ingrid Isabel Jane Julia Karin Laura Linda Louise Lucia Margaret Maria Marie "
    "Martha Mary Monika Nina Olivia Patricia Paula Sabine Sarah Silvia Sofia Susan Teresa Ursula Valentina",
    "Adam Alexander Andreas Anthony Antonio Benjamin Bernard Carlos Charles Daniel David Edward Erik Fernando "
    "Francesco George Giovanni Hans Henry Jacques James Jan Jean John Jonas Joseph Juan Karl Lars Luis Manuel "
    "Martin Matthew Michael Miguel Nicolas Paul Pedro Peter Philip Pierre Robert Simon Stefan Thomas Walter William",
    "Анна Вера Галина Екатерина Елена Ирина Мария Надежда Наталья Ольга Светлана Татьяна",
    "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Михаил Николай Павел Сергей",
)
FAMILY_NAMES = (
    "Adams Andersson Baker Bauer Becker Bernard Brown Clark Davies Dubois Evans Fernandez Fischer Garcia Gonzalez "
    "Hansen Hoffmann Hughes Jensen Johnson Jones Keller Klein Lambert Larsen Lefevre Lopez Martinez Meyer Miller "
    "Moreau Morris Murphy Nielsen Olsen Perez Petersen Richter Roberts Robinson Rossi Russo Sanchez Schmidt Schneider "
    "Schulz Smith Taylor Thompson Torres Turner Wagner Walker Weber Williams Wilson Wright Zimmermann",
)

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Don|Doña"
PARTICLES = "(?:(?:van|von|de|der|den|del|di|da|du|dos|la|le|ter|zu|bin) )*"
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?"
#: Further parts of a name; the first one after a given name, which has no title, must be there.
MORE = rf"(?:-{NAME}| {PARTICLES}{NAME})"
NUMBER_END = r"(?!\p{L}|[ .-]?\p{N})"
#: Kinds of personal data and their patterns; where two match, the first kind counts.
#: None begins within a word or number, which START checks once for all of them.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![\p{L}\p{N}])"
              r"|(?i:(?:password|passwd|pwd|token|secret|api[_-]?key)\s*[=:]\s*[\"']?)[^\s\"']{5,}[^\s\"'.,;:!?)]",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?"
            r"(?![\p{L}\p{N}])",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\p{N})",
    "ip6": r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
           r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\p{N})"
             r"|\(\d{3}\) ?\d{3}-\d{4}(?!\p{N})"
             rf"|\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}{NUMBER_END}"
             rf"|0\d{{1,4}}[ /-]\d{{3,4}}[ -]?\d{{3,4}}{NUMBER_END}|0\d(?:[ .-]\d{{2}}){{4}}{NUMBER_END}",
    "card": r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])",
    "national_id": r"\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "person": rf"(?:{TITLES})\.? {PARTICLES}{NAME}{MORE}{{0,3}}"
              rf"|(?:{'|'.join(' '.join(GIVEN_NAMES).split())})(?![\p{{L}}\p{{N}}]){MORE}{{1,3}}",
}
START = r"(?<![\p{L}\p{N}._%+-])"
#: What stays in front of the replaced part: a title, the name of a secret, a country code.
PREFIXES = {
    "secret": r"^(?:AKIA|ASIA|[^=:]*[=:]\s*[\"']?)",
    "phone": r"^\+\d{1,3}(?=[ .(-])",
    "person": rf"^(?:{TITLES})\.? ",
    "card": r"^\d",
    "iban": r"^[A-Z]{2}\d{2}",
}
#: Endings that stay, a mail domain, or are worked out anew, a card's check digit.
SUFFIXES = {"email": r"@.*$", "card": r"\d$"}
#: A part of a name that is replaced, neither an initial nor a particle.
NAME_PART = r"^\p{Lu}."
#: Where a word that may be part of a name begins or ends.
NAME_EDGE = r"(?<![\p{L}\p{N}]|\p{Lu}['’])(?=\p{Lu}['’\p{Ll}])|(?<=\p{Ll})(?![\p{L}\p{N}])"

HEX_GROUPS = ("0123456789", "abcdef", "ABCDEF")
_LETTERS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
#: Further letters: Latin with marks, Greek, Cyrillic, Armenian, Vietnamese.
_BLOCKS = ((0xC0, 0x180), (0x386, 0x3CF), (0x400, 0x460), (0x531, 0x588), (0x1EA0, 0x1EFA))
#: Characters replace others of their own group only.
GROUPS = _LETTERS + tuple(
    "".join(c for c in map(chr, range(*block)) if of_case(c) and c not in "".join(_LETTERS))
    for block in _BLOCKS for of_case in (str.isupper, str.islower))
#: Rounds of mixing on either side of the shift that leaves nothing in place.
ROUNDS = 4

ANY = f"{START}(?:{'|'.join(KINDS.values())})"


def _with(value: Column, body) -> Column:
    """``body`` of a value that is worked out only once."""
    return F.transform(F.array(value), body)[0]


def _moved(character: Column, by: Column, groups: tuple[str, ...]) -> Column:
    """The character ``by`` places on in its group; others stay."""
    def numbers(of_group) -> Column:
        # One text for the whole list, which Spark turns into a constant.
        return F.split(F.lit(",".join(str(n) for i, g in enumerate(groups) for n in [of_group(i, g)] * len(g))),
                       ",").cast("array<int>")

    place = F.when(character != "", F.instr(F.lit("".join(groups)), character) - 1)
    start = F.get(numbers(lambda i, group: sum(map(len, groups[:i]))), place)
    size = F.get(numbers(lambda i, group: len(group)), place)
    new = F.get(F.split(F.lit("".join(groups)), ""), (start + F.pmod(place - start + by, size)).cast("int"))
    return F.coalesce(new, character)


def _permuted(items: Column, key: Column, move) -> Column:
    """``items`` mixed by ``key``, all moved on by one place, and mixed back.

    Mixing shifts either half by hashes of the other half, in turn, and can be
    undone by whoever knows the key.  So different inputs of the same form never
    meet, and none that has a character to move stays as it is.
    """
    half = F.floor(F.size(items) / 2).cast("int")
    start = F.struct(F.slice(items, F.lit(1), half).alias("left"),
                     F.slice(items, half + 1, F.size(items)).alias("right"))

    def shifted(part: Column, other: Column, turn_no: Column, sign: int) -> Column:
        return F.transform(part, lambda c, i: move(
            c, sign * F.pmod(F.xxhash64(key, turn_no, i, other), F.lit(1 << 30))))

    def forth(state: Column, turn_no: Column) -> Column:
        return F.struct(state["right"].alias("left"), shifted(state["left"], state["right"], turn_no, 1).alias("right"))

    def back(state: Column, turn_no: Column) -> Column:
        return F.struct(shifted(state["right"], state["left"], turn_no, -1).alias("left"), state["left"].alias("right"))

    def on(part: Column) -> Column:
        return F.transform(part, lambda c: move(c, F.lit(1)))

    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    mixed = F.aggregate(turns, start, forth, lambda state: F.struct(
        on(state["left"]).alias("left"), on(state["right"]).alias("right")))
    ends = F.aggregate(F.reverse(turns), mixed, back)
    return F.concat(ends["left"], ends["right"])


def _check_digit_sum(digits: Column) -> Column:
    """Sum of the digits in which every second one, from the last but one, counts double."""
    n = F.size(digits)

    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when((n - i) % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, d: total + d)


def kind_of(entity: Column) -> Column:
    """The kind of an entity found by ``ANY``."""
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        out = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(out)
    return out


def _common_names(key: str) -> Column:
    """A map from each common name to the next one of its line, in an order that depends on the key."""
    pairs = {}
    for line in FAMILY_NAMES + GIVEN_NAMES:
        names = sorted(line.split(), key=lambda name: hashlib.sha256(f"{key}/{name}".encode()).digest())
        names = [name for name in names if name not in pairs]
        pairs.update(zip(names, names[1:] + names[:1]))
    return F.str_to_map(F.lit(",".join(f"{a}:{b}" for a, b in pairs.items())), F.lit(","), F.lit(":"))


def name_surrogate(part: Column, key: str) -> Column:
    """The surrogate of one part of a name: another common name, or other letters.

    The last letter of a name that isn't common stays, since it can mark gender.
    """
    common = _common_names(key)

    def other_letters(name: Column) -> Column:
        last = F.right(name, F.lit(1))
        letters = F.split(F.substring(name, F.lit(1), F.length(name) - 1), "")
        new = _permuted(letters, F.xxhash64(F.concat(F.lit(f"{key}/person/"), last)),
                        lambda c, by: _moved(c, by, GROUPS))
        return F.concat(F.array_join(new, ""), last)

    # Letters that happen to form a common name are mixed once more, as that name stands for another.
    new = F.aggregate(F.sequence(F.lit(1), F.lit(3)), part, lambda name, turn: F.when(
        (turn == 1) | F.map_contains_key(common, name), other_letters(name)).otherwise(name))
    return F.coalesce(F.try_element_at(common, part), new)


def _iban_remainder(country: Column, account: Column) -> Column:
    """The number of an account and its country modulo 97, with 00 for the check digits."""
    characters = F.split(F.concat(F.regexp_replace(account, " ", ""), country, F.lit("00")), "")

    def add(total: Column, c: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
        return (total * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(characters, F.lit(0), add)


def _iban_start(start: Column, account: Column, new_account: Column) -> Column:
    """Country and check digits; these move as far as the valid ones do, from 02 to 98."""
    country = F.left(start, F.lit(2))
    check = F.pmod(F.right(start, F.lit(2)).cast("int") - 2 + _iban_remainder(country, account)
                   - _iban_remainder(country, new_account), F.lit(97)) + 2
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"))


def _card_check(card: Column, new_start: Column) -> Column:
    """The last digit, which makes up for what the other digits changed in the check sum."""
    def digits(number: Column) -> Column:
        return F.split(F.regexp_replace(number, r"\D", ""), "")

    return F.pmod(_check_digit_sum(digits(card)) - _check_digit_sum(digits(F.concat(new_start, F.lit("0")))),
                  F.lit(10)).cast("string")


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of an entity: same kind, form, length and case.

    Cards keep their first digit and account numbers their country; both stay
    valid by their check digits.  Numbers of an IP address stay within 0 to 255;
    e-mail addresses keep their domain.
    """
    def cut(kind: Column, patterns: dict[str, str]) -> Column:
        out = F.lit("")
        for of_kind, pattern in patterns.items():
            out = F.when(kind == of_kind, F.regexp_extract(entity, pattern, 0)).otherwise(out)
        return out

    def person(title: Column) -> Column:
        parts = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), "(?<=[ -])|(?=[ -])")
        return F.concat(title, F.array_join(F.transform(
            parts, lambda part: F.when(part.rlike(NAME_PART), name_surrogate(part, key)).otherwise(part)), ""))

    def characters(kind: Column, head: Column, tail: Column, hexadecimal: Column) -> Column:
        middle = F.substring(entity, F.length(head) + 1, F.length(entity) - F.length(head) - F.length(tail))
        kept = F.when(kind == "card", head).when(kind == "iban", F.left(head, F.lit(2))).when(
            kind == "email", tail).otherwise("")
        new = F.array_join(_permuted(
            F.split(middle, ""), F.xxhash64(F.concat(F.lit(f"{key}/"), kind, F.lit("/"), kept)),
            lambda c, by: F.when(hexadecimal, _moved(c, by, HEX_GROUPS)).otherwise(_moved(c, by, GROUPS))), "")
        return _with(new, lambda new: (
            F.when(kind == "card", F.concat(head, new, _card_check(entity, F.concat(head, new))))
            .when(kind == "iban", F.concat(_iban_start(head, middle, new), new))
            .otherwise(F.concat(head, new, tail))))

    octets = _permuted(F.split(entity, r"\."), F.xxhash64(F.lit(f"{key}/ip/")),
                       lambda c, by: F.pmod(c.cast("int") + by, F.lit(256)).cast("string"))

    def of_kind(kind: Column) -> Column:
        value = F.regexp_replace(entity, PREFIXES["secret"], "")
        found = F.struct(cut(kind, PREFIXES).alias("head"), cut(kind, SUFFIXES).alias("tail"), (
            (kind == "ip6") | (kind == "secret") & value.rlike("^[0-9a-f]+$|^[0-9A-F]+$")).alias("hexadecimal"))
        return _with(found, lambda found: (
            F.when(kind == "person", person(found["head"])).when(kind == "ip", F.array_join(octets, "."))
            .otherwise(characters(kind, found["head"], found["tail"], found["hexadecimal"]))))

    return _with(kind_of(entity), of_kind)


def _entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def _name_parts(found: Column) -> Column:
    """The different parts of all names among the entities of a text."""
    people = F.filter(found, lambda entity: entity.rlike(f"^(?:{KINDS['person']})$"))
    parts = F.flatten(F.transform(people, lambda name: F.split(F.regexp_replace(name, PREFIXES["person"], ""), "[ -]")))
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(NAME_PART)))


def replace_personal_data(docs: DataFrame, key: str, *, text_column: str = "text",
                          count_column: str | None = None) -> DataFrame:
    """``docs`` with every personal datum in its text replaced by its surrogate.

    Names are found by a title or a common given name; their parts are also
    replaced where they stand alone in the same text.

    Other columns, whatever their names, and texts without personal data stay
    as they are; NULL stays NULL.  ``count_column`` names a column to add for
    the number of replacements, without those of names that stand alone.
    """
    text = F.col(f"`{text_column}`")
    found = _entities(text)
    between = F.split(text, ANY, -1)

    def renamed(gap: Column, names: Column) -> Column:
        words = F.transform(F.split(gap, NAME_EDGE, -1), lambda word: F.when(
            F.array_contains(names, word), name_surrogate(word, key)).otherwise(word))
        return F.when(F.size(names) > 0, F.array_join(words, "")).otherwise(gap)

    # Both lists come from the same pattern; the last gap has no entity after it.
    # The outer list of one holds the names, which are thus found once per text.
    replaced = F.transform(F.array(_name_parts(found)), lambda names: F.array_join(F.zip_with(
        between, found, lambda gap, entity: F.concat(renamed(gap, names), F.when(
            entity.isNull(), F.lit("")).otherwise(surrogate(entity, key)))), ""))[0]
    affected = text.rlike(ANY)
    new = F.when(affected, replaced).otherwise(text)
    columns = [new.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    if count_column:
        columns.append(F.when(affected, F.size(found)).otherwise(0).alias(count_column))
    return docs.select(*columns)


def surrogate_collisions(docs: DataFrame, key: str, *, text_column: str = "text") -> DataFrame:
    """Surrogates that stand for more than one original of a kind; none are expected.

    Originals are pre-aggregated in each task, so a datum in very many
    documents costs no more than a rare one, and then spread over all tasks.
    """
    text, spark = F.col(f"`{text_column}`"), docs.sparkSession
    originals = docs.filter(text.rlike(ANY)).select(F.explode(_entities(text)).alias("original")).distinct()
    entities = (originals.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "original")
                .select("original", kind_of(F.col("original")).alias("kind"),
                        surrogate(F.col("original"), key).alias("surrogate")))
    return (entities.groupBy("kind", "surrogate").agg(F.count("*").alias("originals"))
            .filter("originals > 1"))
