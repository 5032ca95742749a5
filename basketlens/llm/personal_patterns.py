"""PII candidate patterns and the labeling functions that vote on their matches.

A labeling function is a SQL expression over the match `m`: 1 for PII, -1 for non-PII, 0 to abstain.
"""

from basketlens.llm.expressions import regex_alternation, let, quoted
from basketlens.llm.spans import Pattern

# Gazetteers: common given and family names, email providers, and street suffixes.
GIVEN_NAMES = (
    """Ahmed Alice Ana Andrea Anna Anne Antonio Barbara Carlos Carmen Charles Claire
David Elena Elizabeth Emma Fatima Hans James Jane Javier Jean Jennifer John José Joseph Juan Julia
Karl Klaus Laura Linda Lucas Luis Maria María Marie Mary Michael Mohammed Nicolas Olivia Patricia
Paul Peter Petra Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Wei
William""".split()
)
FAMILY_NAMES = (
    """Becker Bernard Brown Chen Davis Dubois Durand Fernández Fischer Garcia García
González Johnson Jones Khan Kim Kumar Lee López Martin Martínez Meyer Miller Moreau Müller Nguyen
Patel Petit Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Wagner Wang Weber Williams
Wilson""".split()
)
EMAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo".split()
STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way".split()
)

# Context keywords that indicate PII, followed by those that indicate a non-PII number or name.
CONTEXT_KEYWORDS = {
    "email": "e-?mail mail contact write reach correo courriel".split(),
    "ip": "ip address client host login".split(),
    "card": "card visa mastercard amex payment karte tarjeta carte".split(),
    "phone": "phone tel call fax mobile cell telefon teléfono téléphone".split(),
    "ssn": "ssn social taxpayer".split(),
    "iban": "iban account bank transfer konto cuenta compte".split(),
    "address": "address lives? living ship deliver resides?".split(),
    "name": "mr mrs ms dr prof dear named? signed patient herr frau señora? madame".split(),
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "version build release isbn order invoice serial sku part model".split()
)
ORGANISATION_KEYWORDS = (
    "Inc Ltd GmbH Corp Company University License Foundation Street Avenue Park".split()
)

_HAS_DIGIT = "text RLIKE '[0-9]'"
_DIGITS_SQL = "regexp_replace(m.value, '[^0-9]', '')"
_CAPITALISED_WORD_REGEX = r"\p{Lu}\p{Ll}++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"


def _luhn_check_sql() -> str:
    digit_sql = "CAST(substring(digits, -n, 1) AS INT)"
    weighted_digit_sql = (
        f"if(n % 2 = 1, {digit_sql}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit_sql}])"
    )
    checksum_sql = f"aggregate(sequence(1, length(digits)), 0, (total, n) -> total + {weighted_digit_sql})"
    return let(
        f"if(length(digits) BETWEEN 13 AND 19, {checksum_sql} % 10 = 0, false)",
        digits=_DIGITS_SQL,
    )


def _mod_97_check_sql() -> str:
    chars_sql = "split(substring(code, 5) || left(code, 4), '')"
    reducer_sql = "(rest, symbol) -> CAST(rest || conv(symbol, 36, 10) AS INT) % 97"
    return let(
        f"aggregate({chars_sql}, 0, {reducer_sql}) = 1", code="replace(m.value, ' ')"
    )


PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        base=True,
    ),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check="forall(split(m.value, '[.]'), part -> try_cast(part AS INT) <= 255)",
        needs=_HAS_DIGIT,
        base=True,
    ),
    Pattern(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _luhn_check_sql(), _HAS_DIGIT, base=True
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=f"length({_DIGITS_SQL}) BETWEEN 9 AND 15",
        needs=_HAS_DIGIT,
        base=True,
    ),
    Pattern(
        "phone",
        r"(?<![\d+])(?<!\d[ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
        needs=_HAS_DIGIT,
    ),
    Pattern("ssn", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)", needs=_HAS_DIGIT),
    Pattern(
        "iban",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?\b",
        check=_mod_97_check_sql(),
        needs=_HAS_DIGIT,
    ),
    Pattern(
        "address",
        rf"\b\d{{1,5}} (?:{_CAPITALISED_WORD_REGEX} ){{1,3}}{regex_alternation(STREET_SUFFIXES)}\b",
        needs=_HAS_DIGIT,
    ),
    Pattern(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        needs="(contains(text, '[at]') OR contains(text, '(at)'))",
    ),
    Pattern(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ {_CAPITALISED_WORD_REGEX}(?! ?\p{{Lu}})",
    ),
)

KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))


def _field_matches_sql(field: str, regex: str) -> str:
    return f"m.{field} RLIKE {quoted(regex)}"


def _follows_keyword_sql(keywords: list[str]) -> str:
    """Build SQL that checks for a keyword before the match, with at most two words in between."""
    return _field_matches_sql(
        "before", rf"(?iu)\b{regex_alternation(keywords)}\b(?:\W++\w++){{0,2}}\W*+$"
    )


def _vote_by_kind_sql(**votes: str) -> str:
    branches = " ".join(f"WHEN '{kind}' THEN {vote}" for kind, vote in votes.items())
    return f"CASE m.kind {branches} ELSE 0 END"


def _vote_sql(condition: str, otherwise: int) -> str:
    return f"if({condition}, 1, {otherwise})"


def _negative_vote_sql(*conditions: str) -> str:
    return f"if({' OR '.join(conditions)}, -1, 0)"


LABELING_FUNCTIONS = {
    "strict_format": _vote_by_kind_sql(
        email=_vote_sql(_field_matches_sql("value", r"\W[A-Za-z]{2,6}$"), -1),
        ip=_vote_sql(
            "NOT " + _field_matches_sql("value", r"^(?:0|127|255)\.|\b0\d"), -1
        ),
        card=_vote_sql(
            _field_matches_sql(
                "value", r"^\d{4}(?:([ -]?)\d{4}\1\d{4}\1\d{4}|.?\d{6}.?\d{5})$"
            ),
            0,
        ),
        phone=_vote_sql(
            _field_matches_sql(
                "value", r"^(?:\+[1-9]|\([2-9]|[2-9]\d\d([.-])[2-9]\d\d\1)"
            ),
            0,
        ),
        ssn=_vote_sql(
            "NOT " + _field_matches_sql("value", r"^(?:000|666|9)|-00-|-0000"), -1
        ),
        iban="1",
        address=_vote_sql(_field_matches_sql("after", r"^\.?, \p{Lu}"), 0),
    ),
    "gazetteer": _vote_by_kind_sql(
        email=_vote_sql(
            _field_matches_sql(
                "value", rf"(?i)[@\]) ]{regex_alternation(EMAIL_PROVIDERS)}"
            ),
            0,
        ),
        card=_vote_sql(
            _field_matches_sql("value", "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"), -1
        ),
        address="1",
        name=_vote_sql(
            _field_matches_sql("value", f"^{regex_alternation(GIVEN_NAMES)} "), -1
        ),
    ),
    "family_gazetteer": _vote_by_kind_sql(
        name=_vote_sql(
            _field_matches_sql("value", f" {regex_alternation(FAMILY_NAMES)}$"), 0
        )
    ),
    "cue": _vote_by_kind_sql(
        **{
            kind: _vote_sql(_follows_keyword_sql(keywords), 0)
            for kind, keywords in CONTEXT_KEYWORDS.items()
        }
    ),
    "counter_cue": _negative_vote_sql(
        _follows_keyword_sql(NEGATIVE_CONTEXT_KEYWORDS),
        "m.kind = 'name' AND "
        + _field_matches_sql("value", f" {regex_alternation(ORGANISATION_KEYWORDS)}$"),
    ),
    "odd_shape": _negative_vote_sql(
        _field_matches_sql("before", r"[\p{L}/_=]\z"),
        _field_matches_sql("after", r"^[\p{L}/_]"),
        _field_matches_sql("value", r"^(\p{L}++) \1$"),
    ),
}
