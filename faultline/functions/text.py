"""Error message templates, fingerprints and traceback frames as column expressions.

Grouping relies on a fingerprint that capture clients compute too, so the
server-side value must be byte-identical. The masks below follow Python's
Unicode regular expressions: Java needs ``(?U)`` for Unicode white space, plus
U+001C..U+001F, which Python also treats as white space. The path mask uses
possessive quantifiers so a very long path cannot overflow the JVM stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.json import col_of

# White space as Python's str.strip() and \s see it: Unicode White_Space plus U+001C..U+001F.
WS = r"\s\x1c-\x1f"

# Leading or trailing white space.
STRIP_PATTERN = rf"(?U)\A[{WS}]+|[{WS}]+\z"

# Message masks, applied in this order: (Java pattern, replacement).
MESSAGE_MASKS = [
    (r"0x[0-9a-fA-F]+", "<hex>"),
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>"),
    (rf"(?U)(?:/[^/{WS}]++)++/?", "<path>"),
    (r"""'[^']*'|"[^"]*\"""", "<str>"),
    (r"\p{Nd}+(?:\.\p{Nd}+)?", "<n>"),
    (rf"(?U)[{WS}]+", " "),
]

# Group-id parts are joined by the unit separator, U+001F.
FINGERPRINT_SEPARATOR = "\x1f"
FINGERPRINT_LENGTH = 16
UNKNOWN_ERROR = "UnknownError"

# One traceback frame line: File "<file>", line <n>, in <func>.
FRAME_PATTERN = r'File "([^"\n]*)", line ([0-9]+), in ([^\n]*)'


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space and U+001C..U+001F from both ends."""
    return F.regexp_replace(col_of(c), STRIP_PATTERN, "")


def message_template(message: Column | str) -> Column:
    """Mask the variable parts of an error message; null or empty gives ''."""
    m = col_of(message)
    text = strip_ws(m)
    for pattern, replacement in MESSAGE_MASKS:
        text = F.regexp_replace(text, pattern, replacement)
    text = F.lower(strip_ws(text))
    return F.when(m.isNull() | (m == ""), F.lit("")).otherwise(text)


def fingerprint(error_type: Column | str, tool: Column | str, agent: Column | str,
                message: Column | str) -> Column:
    """First 16 hex characters of SHA-1 over type, tool, agent and template."""
    t = col_of(error_type)
    type_part = strip_ws(F.when(t.isNull() | (t == ""), F.lit(UNKNOWN_ERROR)).otherwise(t))
    tool_part = strip_ws(F.coalesce(col_of(tool), F.lit("")))
    agent_part = strip_ws(F.coalesce(col_of(agent), F.lit("")))
    joined = F.concat_ws(FINGERPRINT_SEPARATOR, type_part, tool_part, agent_part,
                         message_template(message))
    return F.substring(F.sha1(F.encode(joined, "UTF-8")), 1, FINGERPRINT_LENGTH)


def innermost_frame(traceback: Column | str) -> Column:
    """'<func> (<file>:<n>)' from the last frame line of a traceback, else null."""
    frames = F.regexp_extract_all(col_of(traceback), F.lit(FRAME_PATTERN), 0)
    last = F.try_element_at(frames, F.lit(-1))
    func = F.regexp_extract(last, FRAME_PATTERN, 3)
    file = F.regexp_extract(last, FRAME_PATTERN, 1)
    line = F.regexp_extract(last, FRAME_PATTERN, 2)
    return F.when(last.isNotNull(), F.concat(func, F.lit(" ("), file, F.lit(":"), line, F.lit(")")))
