"""Extract the seller-reported property condition from a condition column or the listing title."""

from griya.functions.sql import array, let, literal, lookup, struct
from griya.functions.text import WORD_CHARACTER, contains_any, regex, strip, whole
from griya.schema import UNKNOWN

# Maps recognised values of the source condition column to canonical labels.
STATED_LABELS = {
    "baru": "Baru",
    "baik": "Terawat",
    "bagus": "Terawat",
    "bagus sekali": "Terawat",
    "terawat": "Terawat",
    "butuh renovasi": "Perlu renovasi",
    "perlu renovasi": "Perlu renovasi",
    "sedang renovasi": "Sedang renovasi",
    "baru renovasi": "Direnovasi",
    "baru direnovasi": "Direnovasi",
    "direnovasi": "Direnovasi",
}

# Title patterns: negated conditions, four mutually exclusive claims, and "well maintained".
NEGATION_PATTERN = (
    r"(?:tidak|tak|belum|bukan|tanpa) (?:\w+ ){0,2}(?:terawat|baru|renov\w*|bagus|baik)"
)
CLAIM_PATTERNS = {
    "Perlu renovasi": r"(?:butuh|perlu|memerlukan) (?:di ?)?renov(?:asi)?",
    "Sedang renovasi": r"(?:sedang|proses|on progress) (?:di ?)?renov(?:asi)?",
    "Direnovasi": r"(?:baru|selesai|sudah) (?:di ?)?renov(?:asi)?",
    "Baru": r"rumah baru(?! (?:di ?)?renov)|baru gress|brand new|bangunan baru",
}
WELL_MAINTAINED_PATTERN = r"terawat|kondisi (?:rumah )?(?:bagus|baik|prima)"

# Prefilter: every pattern above requires one of these substrings, so other titles skip regex matching.
_CONDITION_STEMS = ("baru", "renov", "terawat", "bagus", "baik", "prima", "brand")


def _build_condition_struct(label: str, source: str, evidence: str = "''") -> str:
    return struct(
        kondisi_properti=label, asal_kondisi=literal(source), bukti_kondisi=evidence
    )


def _build_phrase_regex(pattern: str) -> str:
    return regex(whole(pattern.replace(r"\w", WORD_CHARACTER)))


def _match_conditions(text: str, patterns: dict[str, str]) -> str:
    """Return an array with one condition struct per labelled pattern that matches ``text``."""
    candidates = array(
        _build_condition_struct(
            literal(label),
            "judul_listing",
            f"regexp_extract({text}, {_build_phrase_regex(pattern)}, 0)",
        )
        for label, pattern in patterns.items()
    )
    return f"filter({candidates}, attempt -> attempt.bukti_kondisi <> '')"


def condition(stated_condition: str, title: str) -> str:
    """Return a struct of label, source and evidence from the stated condition or the lowercase title.

    A recognised stated condition takes precedence. The title determines the label only if it has no
    negated or conflicting claims. The condition is never inferred from price, furnishing or location.
    """
    ambiguous = _build_condition_struct(literal(UNKNOWN), "judul_ambigu")
    unavailable = _build_condition_struct(literal(UNKNOWN), "tidak_tersedia")
    well_maintained_matches = _match_conditions(
        "words", {"Terawat": WELL_MAINTAINED_PATTERN}
    )
    resolved_condition = f"""if(size(claims) > 1 OR words RLIKE {_build_phrase_regex(NEGATION_PATTERN)},
                     {ambiguous}, coalesce(get(claims, 0), get({well_maintained_matches}, 0)))"""
    whitespace_pattern = regex(r"\s+")
    title_condition = let(
        "words",
        f"regexp_replace({title}, {whitespace_pattern}, ' ')",
        let("claims", _match_conditions("words", CLAIM_PATTERNS), resolved_condition),
    )
    stated_label = lookup(f"lower({strip(stated_condition)})", STATED_LABELS, "string")
    return f"""coalesce(
        CASE WHEN {stated_label} IS NOT NULL THEN {_build_condition_struct(stated_label, "kolom_sumber", stated_condition)}
             WHEN {contains_any(title, _CONDITION_STEMS)} THEN {title_condition} END,
        {unavailable})"""
