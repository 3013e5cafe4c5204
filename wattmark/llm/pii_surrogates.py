"""Pseudonymise PII and secrets with format-preserving surrogates, using only Spark built-ins.

Surrogates are derived from a keyed hash, so they are reproducible only with the key. Each preserves
its mention's kind, script, case and punctuation. Cards and IBANs get valid check digits, known
given names map to names of the same gender, and all other names keep their gendered suffix.

A corpus-wide mapping table assigns one surrogate per entity, which preserves referential integrity.
A candidate that collides with a real entity or another surrogate is rejected and regenerated, so
distinct entities stay distinct and no real value is reintroduced.
"""

import hashlib
import hmac
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmark.llm import pii_entities
from wattmark.llm.columns import (
    indices,
    let,
    text_join_key,
    with_struct_fields,
    with_joined_fields,
)
from wattmark.llm.pii_entities import split_characters, mention_pattern
from wattmark.operators.joins import join_lookup, union_all
from wattmark.scratch import held, staged

# (pattern, replacement alphabet) pairs. Each character uses the first pattern that it matches.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδθκλμνπρστφχ"),
    (r"\p{IsArmenian}", "աբգդեզիլկմնոստր"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסקרשת"),
    (r"\p{IsArabic}", "ابتجحدرزسشعفقكلمنهوي"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそ"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソ"),
    (r"\p{IsHan}", "山川田林森石木水金土日月天文明安平和"),
    (".", "bcdfghjklmnprstvwz"),
)
# Short values can exhaust their surrogates, so candidates grow by one character every few attempts.
ATTEMPTS_PER_LENGTH, MAX_ATTEMPTS = 4, 64
FIXED_LENGTH_KINDS = ("card", "device", "iban", "ipv4", "ipv6", "national_id")


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII mentions in `text`, and add `n_replaced` and the sorted `replaced_kinds`.

    Null texts and texts without mentions are unchanged. Duplicate rows are rewritten identically,
    and null or duplicate ids do not affect the result. The tables that map real values to
    surrogates are deleted from the shared folder before this function returns.
    """
    text = F.col("text")
    matches = F.regexp_extract_all(text, mention_pattern(text), 0)
    keyed = docs.select(text_join_key().alias("key"), "text")
    exploded = keyed.select("key", F.posexplode(matches).alias("place", "mention"))
    parsed = with_struct_fields(
        exploded.distinct(), pii_entities.parse_mention(F.col("mention"))
    )
    with held(parsed) as mentions, surrogate_table(mentions, secret_key) as surrogates:
        value = F.when(F.col("kind") == "ipv4", F.col("surrogate")).otherwise(
            _apply_original_format(F.col("surrogate"), F.col("value"))
        )
        is_replaced = F.col("surrogate").isNotNull()
        replacement = F.when(is_replaced, F.concat("lead", value, "tail")).otherwise(
            F.col("mention")
        )
        replacements_by_text = staged(
            join_lookup(mentions, surrogates, ["kind", "entity"])
            .groupBy("key")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("place", replacement.alias("new")))
                ).new.alias("new"),
                F.count("surrogate").alias("n"),
                F.sort_array(F.collect_set(F.when(is_replaced, F.col("kind")))).alias(
                    "kinds"
                ),
            )
        )

    def apply_replacements(row: Column) -> Column:
        segments = F.split(text, mention_pattern(text))
        new_text = F.array_join(
            F.zip_with(segments, row.new, lambda a, b: F.concat_ws("", a, b)), ""
        )
        return F.struct(
            F.when(row.n > 0, new_text).otherwise(text).alias("text"),
            F.coalesce(row.n, F.lit(0)).alias("n_replaced"),
            F.coalesce(row.kinds, F.array()).alias("replaced_kinds"),
        )

    return with_joined_fields(docs, replacements_by_text, apply_replacements)


@contextmanager
def surrogate_table(mentions: DataFrame, secret_key: str) -> Iterator[DataFrame]:
    """Yield a temporary table with one row (`kind`, `entity`, `surrogate`) per distinct entity.

    Given names are permuted within a fixed list, so their surrogates may be real values elsewhere.
    No other name may map to a name on that list. When candidates collide, the entity that sorts
    first keeps the surrogate. Only the first attempt shuffles all values; retries look up just
    their own candidates.
    """
    if not secret_key:
        raise ValueError("Surrogates need a key")
    entities = mentions.select("kind", "entity").dropna().distinct()
    is_given_name = F.col("kind") == "given_name"
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _surrogate_given_name(secret_key)
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = pending.select("kind", F.col("entity").alias("surrogate"))
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        F.asc_nulls_first("entity")
    )
    is_given_stem = F.col("surrogate").isin(*sorted(pii_entities.GIVEN_STEMS))
    is_accepted = (F.row_number().over(collision_window) == 1) & ~(
        (F.col("kind") == "family_name") & is_given_stem
    )
    candidate = _draw(secret_key).alias("surrogate")

    def generate_candidates(df: DataFrame, attempt: int) -> DataFrame:
        return df.withColumn("attempt", F.lit(attempt)).select(
            "kind", "entity", candidate
        )

    candidates = generate_candidates(pending, 0)
    reserved_to_check = reserved
    with ExitStack() as stack:
        for attempt in range(MAX_ATTEMPTS):
            checked = candidates.unionByName(
                reserved_to_check, allowMissingColumns=True
            ).withColumn("won", is_accepted)
            results = stack.enter_context(
                held(checked.filter(F.col("entity").isNotNull()))
            )
            assigned.append(results.filter("won").drop("won"))
            rejected = results.filter("NOT won")
            if rejected.isEmpty():
                yield union_all(assigned)
                return
            reserved = reserved.unionByName(assigned[-1].drop("entity"))
            # Materialise the candidates so that Spark knows their size when it plans the join.
            candidates = stack.enter_context(
                held(generate_candidates(rejected, attempt + 1))
            )
            reserved_to_check = reserved.join(
                candidates, ["kind", "surrogate"], "left_semi"
            )
    raise RuntimeError(
        "Some kind of entity has too few unused values left to draw surrogates from"
    )


def _surrogate_given_name(secret_key: str) -> Column:
    """Map a given name to the next of the same script and gender in an HMAC-ordered cycle."""
    pairs = []
    for names in pii_entities.GIVEN_NAMES.values():
        cycle = sorted(
            names,
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{next_name}".lower()
            for name, next_name in pairwise([*cycle, cycle[0]])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))[F.col("entity")]


def _draw(secret_key: str) -> Column:
    """Generate a candidate surrogate for the row's `entity` and `attempt`, in normalised form."""
    kind = F.col("kind")
    entity = F.col("entity")
    attempt = F.col("attempt")
    inner_key, outer_key = (
        hashlib.sha256(f"{label}:{secret_key}".encode()).hexdigest()
        for label in ("inner", "outer")
    )
    message = F.concat_ws(":", F.lit(inner_key), kind, entity, attempt.cast("string"))
    seed = F.sha2(F.concat(F.lit(outer_key), F.sha2(message, 256)), 256)

    def hash_to_int(seed: Column, pos: Column, modulus: Column | int) -> Column:
        digest = F.sha2(F.concat(seed, pos.cast("string")), 256)
        return (F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % modulus).cast(
            "int"
        )

    def generate_ipv4(seed: Column) -> Column:
        octets = (
            hash_to_int(seed, F.lit(pos), size) + 1
            for pos, size in enumerate((223, 254, 254, 254))
        )
        return F.concat_ws(".", *(octet.cast("string") for octet in octets))

    def substitute_chars(seed: Column, is_hex: Column) -> Column:
        extra_length = F.floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
        length = F.length(entity) + F.when(kind.isin(*FIXED_LENGTH_KINDS), 0).otherwise(
            extra_length
        )

        def pick_replacement(character: Column, pos: Column) -> Column:
            alphabet = (
                F.when(
                    (kind == "card") & (pos == 0) | (kind == "iban") & (pos < 2),
                    character,
                )
                .when((kind == "phone") & pos.isin(0, 3), "23456789")
                .when((kind == "street") & (pos == 0) & (character <= "9"), "123456789")
                .when(is_hex & character.between("a", "f"), "abcdef")
            )
            is_stem_end = (kind == "family_name") & (pos == length - 1)
            for pattern, letters in ALPHABETS:
                final_chars = "".join(
                    c for c in letters if c not in pii_entities.AMBIGUOUS_FINAL_CHARS
                )
                allowed = F.when(is_stem_end, final_chars).otherwise(letters)
                alphabet = alphabet.when(character.rlike(pattern), allowed)
            return let(
                alphabet,
                lambda a: F.substring(a, hash_to_int(seed, pos, F.length(a)) + 1, 1),
            )

        return F.array_join(
            F.transform(
                split_characters(F.rpad(entity, length, entity)), pick_replacement
            ),
            "",
        )

    def generate_surrogate(seed: Column) -> Column:
        is_hex = kind.isin("secret", "ipv6", "device") & entity.rlike("^[0-9a-f]+$")
        substituted = let(is_hex, lambda bound: substitute_chars(seed, bound))
        return F.when(kind == "ipv4", generate_ipv4(seed)).otherwise(
            let(substituted, _with_check_digits)
        )

    return let(seed, generate_surrogate)


def _with_check_digits(surrogate: Column) -> Column:
    payload = F.left(surrogate, F.length(surrogate) - 1)
    luhn_digit = (10 - pii_entities.luhn_remainder(F.concat(payload, F.lit("0")))) % 10
    country = F.substring(surrogate, 1, 2)
    account = F.substr(surrogate, F.lit(5))
    remainder = F.aggregate(
        split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        lambda acc, c: F.concat(acc.cast("string"), F.conv(c, 36, 10)).cast("int") % 97,
    )
    return (
        F.when(F.col("kind") == "card", F.concat(payload, luhn_digit.cast("string")))
        .when(
            F.col("kind") == "iban",
            F.concat(country, F.format_string("%02d", 98 - remainder), account),
        )
        .otherwise(surrogate)
    )


def _apply_original_format(surrogate: Column, original: Column) -> Column:
    """Format a normalised surrogate with the case and punctuation of the original mention.

    Characters are sorted by position and joined once, to avoid quadratic time on long secrets.
    """
    alnum_pattern = r"[\p{L}\p{N}]"

    def overlay_chars(old_chars: Column, new_chars: Column) -> Column:
        def with_position(pos: Column, character: Column) -> Column:
            return F.struct(pos.alias("at"), character.alias("character"))

        def replace_char(pos: Column, i: Column) -> Column:
            is_upper = old_chars[pos] != F.lower(old_chars[pos])
            return with_position(
                pos,
                F.when(is_upper, F.upper(F.get(new_chars, i))).otherwise(
                    F.get(new_chars, i)
                ),
            )

        alnum_positions = F.filter(
            indices(F.size(old_chars)), lambda pos: old_chars[pos].rlike(alnum_pattern)
        )
        other_positions = F.filter(
            indices(F.size(old_chars)), lambda pos: ~old_chars[pos].rlike(alnum_pattern)
        )
        preserved = F.transform(
            other_positions, lambda pos: with_position(pos, old_chars[pos])
        )
        return F.array_join(
            F.sort_array(
                F.concat(F.transform(alnum_positions, replace_char), preserved)
            ).character,
            "",
        )

    cased = F.when(original == F.upper(original), F.upper(surrogate)).otherwise(
        surrogate
    )
    char_arrays = F.array(split_characters(original), split_characters(cased))
    overflow = F.substr(cased, F.regexp_count(original, F.lit(alnum_pattern)) + 1)
    return F.concat(
        let(char_arrays, lambda bound: overlay_chars(bound[0], bound[1])), overflow
    )
