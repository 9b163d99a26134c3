"""Pseudonymisation of ids and masking of PII in free text."""

from refundry.functions.sql import literal
from refundry.functions.text import SPACE, WORD, is_not_blank, split_words, strip

MIN_NAME_TOKEN_LENGTH = 3

# The lookbehind anchors a match to the start of a character run, which keeps matching linear-time on long words.
_EMAIL_PATTERN = rf"(?:\G|(?<![{WORD}.+-]))[{WORD}.+-]++@[{WORD}-]++\.[{WORD}.]++"
_PHONE_PATTERN = rf"(?=[+\p{{Nd}}])(?<![{WORD}])\+?\p{{Nd}}[\p{{Nd}}{SPACE}-]{{8,}}\p{{Nd}}(?![{WORD}])"

# Regex templates that match one token as a whole word, unless it is part of an existing placeholder.
_TOKEN_TEMPLATE = r"(?iu:\Q%1$s\E)"
_NAME_PLACEHOLDER_PATTERN = r"(?:CUSTOMER|AGENT)\]"
_WHOLE_TOKEN_TEMPLATE = rf"(?={_TOKEN_TEMPLATE})(?<![{WORD}])(?!\[{_NAME_PLACEHOLDER_PATTERN}|(?<=\[){_NAME_PLACEHOLDER_PATTERN}){_TOKEN_TEMPLATE}(?![{WORD}])"


def pseudonymise_id(
    identifier: str, prefix: str, digits: int = 10, secret: str = ""
) -> str:
    """Hash an id to a deterministic pseudonym such as ``agent-1F0C9A77B2``. Null and blank ids are unchanged."""
    salt = f"{secret}|{prefix}|" if secret else f"{prefix}|"
    digest = f"upper(substring(sha2(concat({literal(salt)}, {identifier}), 256), 1, {literal(digits)}))"
    return f"IF({is_not_blank(identifier)}, concat({literal(prefix + '-')}, {digest}), {identifier})"


def fold_case(text: str) -> str:
    """Normalise text for case-insensitive comparison."""
    dot_above = literal("\N{COMBINING DOT ABOVE}")
    return f"upper(replace(lower({text}), {dot_above}, ''))"


def tokenise_name(name: str) -> str:
    """Return the tokens to mask: the full name and each word of at least ``MIN_NAME_TOKEN_LENGTH`` characters."""
    words = (
        f"filter({split_words(name)}, word -> length(word) >= {MIN_NAME_TOKEN_LENGTH})"
    )
    return f"array_remove(array_union(array({strip(name)}), {words}), '')"


def mask_tokens(text: str, tokens: str, placeholder: str) -> str:
    """Replace case-insensitive, whole-word matches of each token with the placeholder, longest token first.

    A regex is compiled only for tokens still present in the text. Null tokens leave the text unchanged.
    """
    sorted_tokens = f"sort_array(transform({tokens}, token -> named_struct('rank', -length(token), 'token', token))).token"
    end_quote = literal(r"\E")
    escaped_end_quote = literal(r"\E\\E\Q")
    pattern = f"format_string({literal(_WHOLE_TOKEN_TEMPLATE)}, replace(token, {end_quote}, {escaped_end_quote}))"
    contains_token = f"contains({fold_case('masked')}, {fold_case('token')})"
    merge_lambda = f"(masked, token) -> IF({contains_token}, regexp_replace(masked, {pattern}, {literal(placeholder)}), masked)"
    return f"coalesce(aggregate({sorted_tokens}, {text}, {merge_lambda}), {text})"


def mask_name(text: str, name: str, placeholder: str) -> str:
    """Mask the tokens of one name. The name is tokenised only if the text contains at least one of its words."""
    contains_name_word = (
        f"exists({split_words(fold_case(name))}, word -> contains(folded, word))"
    )
    # The single-element array binds ``folded``, so the text is case-folded once rather than once per word.
    mentions_name = f"exists(array({fold_case(text)}), folded -> {contains_name_word})"
    return f"IF({mentions_name}, {mask_tokens(text, tokenise_name(name), placeholder)}, {text})"


def mask_emails(text: str) -> str:
    """Replace email addresses with ``[EMAIL]``."""
    return f"IF(contains({text}, '@'), regexp_replace({text}, {literal(_EMAIL_PATTERN)}, '[EMAIL]'), {text})"


def mask_phones(text: str) -> str:
    """Replace runs of ten or more digits, spaces and hyphens with ``[PHONE]``. Dates are also masked, to be safe."""
    return f"regexp_replace({text}, {literal(_PHONE_PATTERN)}, '[PHONE]')"
