"""Replace PII with keyed, format-preserving pseudonyms using only Spark SQL functions.

A value is replaced only if it passes validation for its PII type, and its pseudonym is also valid.
Pseudonyms depend only on the key and the value, so equal values stay linked across documents and
runs, even if their separators or case differ.

Every possible start of a number or date is checked, including inside another candidate, so an
invalid candidate cannot hide a valid one. If valid candidates overlap, the first is selected.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.llm.feistel import FeistelCipher
from wildclime.llm.frames import bind, derive_columns
from wildclime.llm.personal_data import (
    PiiType,
    email_pii_type,
    interleave,
    numeric_pii_types,
)
from wildclime.session import configured

Replace = Callable[[Sequence[PiiType], Column], Column]

# Upper bound on the words in a number or date, and so on the candidates that can start inside one.
_MAX_WORDS = 32
# Spark's analyzer needs an extra iteration for each level of lambda nesting.
_NESTED_LAMBDA_CONF = {"spark.sql.analyzer.maxIterations": "300"}


def pseudonymize(
    docs: DataFrame, key: str, *, day_first: bool = False, restore: bool = False
) -> DataFrame:
    """Pseudonymize PII in ``text`` and list the changes in ``replacements``, without a shuffle.

    Each replacement has the new ``value``, which differs from the original, and a ``kind``:

    - ``email``: a local part of any length; the domain and each letter's script are preserved;
    - ``iban`` and ``card``: check digits must be valid; the country is preserved, as are a card's
      first four digits and each four-digit group's contribution to its checksum;
    - ``phone``: North American, or with a calling code, which is preserved and sets the length;
    - ``social_security``: a number that can be issued in the United States;
    - ``ip_address``: IPv4; each octet keeps its number of digits;
    - ``date``: a valid date from 1900 to 2099; day and month keep their number of digits, and May,
      which has no abbreviation, is preserved. ``day_first`` controls how ``1/2/2003`` is parsed.

    With ``restore``, the same ``key`` converts pseudonyms back to the original values. Derived key
    material is embedded in the query plan, so protect plans and event logs like the key itself.

    Null text stays null, and null or empty text has no replacements. Only ``text`` is read, so ids
    may be null or duplicated.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text, email = F.col("text"), email_pii_type()

    def replace(pii_types: Sequence[PiiType], value: Column) -> Column:
        def replace_if_matches(pii_type: PiiType) -> Column:
            new = pii_type.replace(
                value, FeistelCipher(key.encode(), pii_type.name, restore)
            )
            replacement = F.struct(
                F.lit(pii_type.name).alias("kind"),
                new.alias("value"),
                value.alias("old"),
            )
            return F.when(value.rlike(f"^(?:{pii_type.pattern})$"), replacement)

        return F.coalesce(*map(replace_if_matches, pii_types))

    def merge_results(emails: Column, segments: Column) -> Column:
        matches = F.flatten(F.zip_with(segments["found"], emails, F.array_append))
        changed = F.filter(matches, lambda match: match["value"] != match["old"])
        replacements = F.transform(changed, lambda match: match.dropFields("old"))
        return _replacement_result(
            interleave(segments["text"], emails["value"]), replacements
        )

    has_at_sign = text.contains("@")
    raw_emails = F.when(
        has_at_sign, F.regexp_extract_all(text, F.lit(email.pattern), 0)
    )
    emails = F.transform(
        F.coalesce(raw_emails, F.array()), lambda x: replace([email], x)
    )
    raw_segments = F.when(has_at_sign, F.split(text, email.pattern)).otherwise(
        F.array(text)
    )
    segments = F.transform(
        raw_segments,
        lambda x: _replace_numeric_pii(x, numeric_pii_types(day_first), replace),
    )
    pseudonymized = bind(emails, lambda x: bind(segments, partial(merge_results, x)))
    with configured(docs.sparkSession, _NESTED_LAMBDA_CONF):
        return derive_columns(
            docs,
            F.when(text.rlike(r"[\d@]"), pseudonymized),
            lambda result: {
                "text": F.coalesce(result["text"], text),
                "replacements": F.coalesce(result["found"], F.array()),
            },
        )


def _replacement_result(text: Column, replacements: Column) -> Column:
    return F.struct(text.alias("text"), replacements.alias("found"))


def _replace_numeric_pii(
    text: Column, pii_types: Sequence[PiiType], replace: Replace
) -> Column:
    """Replace valid numbers and dates, splitting text so segment n + 1 starts with candidate n."""
    pii_pattern = "|".join(pii_type.pattern for pii_type in pii_types)
    end_pattern = r"(?:(?=T\d\d:)|(?![A-Za-z\d]|\.\d))"
    start_pattern = (
        rf"(?=[\dA-Z+(])(?<![A-Za-z\d])(?<!\d\.)(?=({pii_pattern}){end_pattern})"
    )

    def apply_replacements(
        candidates: Column, segments: Column, selected: Column
    ) -> Column:
        def concat_segments(start: Column, next_position: Column) -> Column:
            end = F.coalesce(F.get(selected, next_position) + 1, F.size(segments))
            return F.array_join(F.slice(segments, start + 1, end - start), "")

        def replace_candidate(i: Column, position: Column) -> Column:
            suffix = F.substr(
                concat_segments(i + 1, position + 1), F.length(candidates[i]["old"]) + 1
            )
            return F.concat(candidates[i]["value"], suffix)

        prefix = F.substr(concat_segments(F.lit(0), F.lit(0)), F.lit(2))
        new_text = F.concat_ws("", prefix, F.transform(selected, replace_candidate))
        return _replacement_result(
            new_text, F.transform(selected, lambda i: candidates[i])
        )

    def resolve_candidates(candidates: Column) -> Column:
        def select_and_replace(segments: Column) -> Column:
            selected = _select_non_overlapping(candidates, segments)
            return bind(selected, partial(apply_replacements, candidates, segments))

        # Prepend a space so that a candidate at offset 0 still has a segment before it.
        replaced = bind(
            F.split(F.concat(F.lit(" "), text), start_pattern), select_and_replace
        )
        any_valid = F.exists(
            candidates, lambda candidate: candidate["value"].isNotNull()
        )
        return F.when(any_valid, replaced).otherwise(
            _replacement_result(text, F.slice(candidates, 1, 0))
        )

    matches = F.regexp_extract_all(text, F.lit(start_pattern), 1)
    return bind(
        F.transform(matches, lambda match: replace(pii_types, match)),
        resolve_candidates,
    )


def _select_non_overlapping(candidates: Column, segments: Column) -> Column:
    """Return the indices of valid candidates that do not start inside a previously selected one.

    A fold would copy its accumulator at every step. Instead, each candidate is encoded as its index
    and the number of later candidates it overlaps, and a regex skips those in a single pass.
    """

    def encode(lengths: Column, candidate: Column, i: Column) -> Column:
        def count_overlaps(acc: Column, length: Column) -> Column:
            return F.array(acc[0] - length, acc[1] + (acc[0] > length).cast("int"))

        initial = F.array(F.length(candidate["old"]), F.lit(0))
        n_overlaps = F.aggregate(
            F.slice(lengths, i + 2, _MAX_WORDS), initial, count_overlaps
        )[1]
        is_valid = candidate["value"].isNotNull()
        return F.when(is_valid, F.format_string("<%d:%d>", i, n_overlaps)).otherwise(
            "<>"
        )

    def encode_all(lengths: Column) -> Column:
        return F.array_join(
            F.transform(candidates, lambda x, i: encode(lengths, x, i)), ""
        )

    skip_pattern = "|".join(
        f"{count}>(?:[^>]*+>){{{count}}}" for count in range(_MAX_WORDS + 1)
    )
    encoded = bind(F.transform(segments, lambda segment: F.length(segment)), encode_all)
    return F.regexp_extract_all(encoded, F.lit(rf"<(\d+):(?:{skip_pattern})"), 1).cast(
        "array<int>"
    )
