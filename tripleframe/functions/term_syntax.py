"""What RDF terms look like, for the validator, the readers and the writers alike.

All are regular expressions for Spark's ``rlike`` family. ``IRI`` is deliberately wide:
whatever the validator accepts can be written to a file and read back.
"""

from __future__ import annotations

# Letters that names may hold, and what may follow a name's first character, as the Turtle grammar lists them.
LETTER = (r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}\x{200D}"
          r"\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}")
INNER = LETTER + r"0-9_\-\x{B7}\x{300}-\x{36F}\x{203F}\x{2040}"

IRI = r'<[^ <>"]+>'
LANG = r"@[A-Za-z]+(?:-[A-Za-z0-9]+)*"
BLANK = r"_:[A-Za-z0-9_.\-]+"

# A blank label that Turtle allows: no hyphen first, no dot last.
TURTLE_BLANK = rf"_:[{LETTER}0-9_](?:[{INNER}.]*[{INNER}])?"
# A line also holds the labels that only the validator accepts.
LINE_BLANK = rf"_:[{INNER}.]+"
