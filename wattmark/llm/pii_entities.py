"""Finding personal data and secrets in texts, with built-in functions only.

A *mention* is a match in a text. Its *entity* is its kind together with its letters and digits in
lower case, so that `(202) 555-0143` and `+1 202.555.0143` are the same phone number.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmark.llm.columns import let


class EntityPattern(NamedTuple):
    """Patterns for a mention: the `value` that identifies, between parts that tell its kind."""

    kind: str
    lead: str
    value: str
    tail: str = ""


_LETTER = r"A-Za-zÀ-ɏͰ-ӿ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_COUNTRY_CODE = r"\+(?:[17]|\d{2,3})[ .-]?"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,3}"""
_STREET_NAME = r"\p{Lu}\p{Ll}{1,40}+(?: \p{Lu}\p{Ll}{1,40}+){0,2}"
_HOUSE_NUMBER = r"[1-9]\d{0,3}[a-z]?(?![.-]\d|[.\w]{0,64}@| \d{3,4}\b)"
_STREET_PREPOSITION = "(?:de la |de l'|del |des |du |de )?"
# Kinds of street in English, French, German and Spanish.
_ENGLISH_STREET = " (?:Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St)"
_FRENCH_STREET = " (?:[Rr]ue|avenue|boulevard|chemin|impasse|quai) "
_GERMAN_STREET = "(?:allee|gasse|platz|strasse|straße|weg) "
_SPANISH_STREET = "(?:[Aa]venida|[Cc]alle|Paseo|Plaza) "

# The first shape that fits decides. A secret that its lead marks may be of any length.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        rf"[\w{_LETTER}.%+-]{{1,64}}+@(?:[\w-]{{1,63}}\.){{1,8}}",
        "[A-Za-z]{2,24}",
    ),
    EntityPattern("secret", "(?:AKIA|ASIA)", "[A-Z0-9]{16}"),
    EntityPattern(
        "secret", "(?:gh[oprsu]_|xox[abps]-|sk-|[ps]k_live_|AIza)", r"[\w-]{20,}+"
    ),
    EntityPattern(
        "secret",
        _SECRET_NAME + r"""(?:= {0,3}["']?|: {0,3}(?:["']|(?=\S{0,64}\d)))""",
        r"""[^\s"']{6,}+""",
    ),
    EntityPattern("secret", "(?:Bearer |eyJ)", r"[\w.+/=-]{24,}+"),
    EntityPattern("secret", "PRIVATE KEY-----", r"[A-Za-z0-9+/=\s]{40,}+", "-----END"),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
    ),
    EntityPattern(
        "card", "", r"[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}|\d{9,15})"
    ),
    EntityPattern("national_id", "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern("ipv4", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityPattern("device", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityPattern(
        "phone", f"(?:{_COUNTRY_CODE})?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", _COUNTRY_CODE, r"\(?\d(?:[ .()-]{0,2}\d){6,11}"),
    EntityPattern(
        "phone",
        r"(?<!\d[ .,])0",
        r"(?=(?:[ /]?\d){9})[1-9]\d{0,3}[ /]\d{2,8}(?: \d{2,4}){0,3}",
    ),
    EntityPattern(
        "street", "", rf"[1-9]\d{{0,4}}[A-Z]? {_STREET_NAME}", _ENGLISH_STREET
    ),
    EntityPattern(
        "street",
        f"{_HOUSE_NUMBER},?{_FRENCH_STREET}{_STREET_PREPOSITION}",
        _STREET_NAME,
    ),
    EntityPattern("street", "", r"\p{Lu}\p{Ll}{2,30}?", _GERMAN_STREET + _HOUSE_NUMBER),
    EntityPattern(
        "street",
        _SPANISH_STREET + _STREET_PREPOSITION,
        _STREET_NAME,
        f",? {_HOUSE_NUMBER}",
    ),
)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily
        Emma Isabel Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Monika Olivia
        Patricia Sabine Sarah Sofía Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andreas Antonio Carlos Daniel David François Hans Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Luis Michael Miguel Nicolas Pablo Paul Peter Pierre
        Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Forms of address, the small words within names, and the endings by which names show gender.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
PARTICLES = "da de del den der di du la le van von".split()
GENDERED_ENDINGS = (
    """o a ski ska ová а я ов ова ев ева ин ина ский ская ович овна евич евна
    ος ου ης η ας α""".split()
)
# A stem that ends in one of these letters could be read as a shorter stem with another ending.
AMBIGUOUS_FINAL_CHARS = "".join(
    ending.removesuffix(shorter)[-1]
    for ending in GENDERED_ENDINGS
    for shorter in ("", *GENDERED_ENDINGS)
    if ending != shorter and ending.endswith(shorter)
)
# The stems that spell a listed given name, by themselves or with an ending.
GIVEN_STEMS = {
    name.lower().removesuffix(ending)
    for names in GIVEN_NAMES.values()
    for name in names
    for ending in ("", *GENDERED_ENDINGS)
}

_NAME_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,40}+(?!\p{L})"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLES = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+"
_INITIALS_AND_PARTICLES = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
)
_NEXT_WORD = rf"(?:-| {_INITIALS_AND_PARTICLES}){_NAME_WORD}"
_PERSON = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})"
    rf"(?:{_TITLES}{_INITIALS_AND_PARTICLES}|(?=(?:{_GIVEN_NAME}){_NEXT_WORD}))"
    rf"({_NAME_WORD}(?:{_NEXT_WORD}){{0,3}})"
)
_ENDING = "|".join(GENDERED_ENDINGS)
NAME_PATTERNS = (
    EntityPattern("given_name", "", f"{_GIVEN_NAME}|{_GIVEN_NAME.upper()}"),
    EntityPattern(
        "family_name", "", r"[\p{L}']{2,}?", f"(?:{_ENDING}|{_ENDING.upper()})?"
    ),
)


def _extract_name_words(text: Column) -> Column:
    """The words of the names in a text, which follow a title or start with a given name.

    They come sorted, each also in capitals. Initials and particles are not among them.
    """
    people = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 1), " ")
    words = F.regexp_extract_all(people, F.lit(_NAME_WORD), 0)
    spellings = F.flatten(F.transform(words, lambda word: F.array(word, F.upper(word))))
    return F.sort_array(F.array_distinct(spellings))


def _build_prefix_alternation(words: Column) -> Column:
    """A pattern for some sorted words, in which those with the same first letters share a branch.

    A register of thousands of names is then not searched for each of them at every capital.
    """

    def branch(word: Column, i: Column) -> Column:
        start = F.substring(word, 1, 2)
        rest = F.substr(word, F.lit(3))
        opening = F.concat(F.lit(")|"), start, F.lit("(?:"))
        return F.concat(
            F.when(F.get(words, i - 1).startswith(start), "|").otherwise(opening), rest
        )

    # The first branch closes `(?!)`, which matches nothing.
    return F.concat(
        F.lit("(?!"), F.array_join(F.transform(words, branch), ""), F.lit(")")
    )


def mention_pattern(text: Column) -> Column:
    """The pattern for a text's mentions. Each word of a name in it also counts on its own."""
    shapes = "|".join(
        f"{shape.lead}(?:{shape.value}){shape.tail}" for shape in ENTITY_PATTERNS
    )
    structured = F.lit(rf"(?<!\p{{Alnum}})(?:{shapes})(?!\p{{Alnum}})")

    def with_names(names: Column) -> Column:
        words = F.format_string(
            r"|(?=\p{Lu})(?<!\p{L})(?:%s)(?!\p{L})", _build_prefix_alternation(names)
        )
        return F.when(F.size(names) > 0, F.concat(structured, words)).otherwise(
            structured
        )

    return let(_extract_name_words(text), with_names)


def parse_mention(mention: Column) -> Column:
    """A mention's `kind`, its `lead`, `value` and `tail`, and the `entity` that it stands for.

    The entity is null for a card number that fails its check digit, and for mere punctuation.
    """

    def parsed_as(shape: EntityPattern) -> Column:
        pattern = rf"\A({shape.lead})({shape.value})({shape.tail})\z"
        parts = [
            F.regexp_extract(mention, pattern, i).alias(EntityPattern._fields[i])
            for i in (1, 2, 3)
        ]
        return F.when(
            mention.rlike(pattern), F.struct(F.lit(shape.kind).alias("kind"), *parts)
        )

    def with_entity(parts: Column) -> Column:
        plain = F.regexp_replace(F.lower(parts.value), r"[^\p{L}\p{N}]", "")
        entity = (
            F.when(parts.kind == "ipv4", parts.value)
            .when(parts.kind == "card", F.when(luhn_remainder(plain) == 0, plain))
            .when(plain != "", plain)
        )
        return parts.withField("entity", entity)

    return let(
        F.coalesce(*map(parsed_as, ENTITY_PATTERNS + NAME_PATTERNS)), with_entity
    )


def split_characters(text: Column) -> Column:
    """The code points of a text."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def luhn_remainder(digits: Column) -> Column:
    """Zero if a number's last digit is its Luhn check digit."""
    weighted = F.transform(
        split_characters(F.reverse(digits)), lambda d, i: d.cast("int") * (1 + i % 2)
    )
    digit_sums = F.transform(weighted, lambda d: F.when(d > 9, d - 9).otherwise(d))
    return F.aggregate(digit_sums, F.lit(0), lambda total, d: total + d) % 10
