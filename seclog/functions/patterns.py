"""Regular expressions for the two log formats (Java dialect).

``(?U)`` makes ``\\s`` Unicode aware; digits are spelled ``[0-9]`` so that only
ASCII digits count.  Tokens (user, address, URL) are runs of non-white-space.

Each pattern is evaluated once per line: the line patterns are rewritten into
a packed string whose parts are cut out with cheap string functions, and the
message patterns return their whole match, whose tokens sit at fixed places
counted from the end.
"""

from seclog.functions.text import NWS, WS

_TOK = NWS + "+"

# Access log, Common or Combined format; anything may follow the byte count.
# Groups: 1 ip, 2 time text, 3 method, 4 url, 5 status, 6 bytes.
WEB_LINE = (
    r"(?U)^(" + _TOK + r") " + _TOK + " " + _TOK
    + r' \[([^\]]+)\] "(' + _TOK + ") (" + _TOK + r') [^"]+" ([0-9]{3}) ([0-9]+|-)'
)
# Time text cannot hold "]" and the other groups hold no white space, so this
# packing can be split back unambiguously.
WEB_LINE_PACKED = "$2]$1 $3 $4 $5 $6"
# The line pattern followed by the rest of the line, for the packing rewrite.
WEB_LINE_WHOLE = WEB_LINE + r"(?s:.*)"

# Syslog header of an sshd line.  Groups: 1 month, 2 day, 3 time, 4 message.
SYSLOG_SSHD = (
    r"(?Us)^(\w{3})" + WS + r"+([0-9]+)" + WS + r"+([0-9]{2}:[0-9]{2}:[0-9]{2})"
    + WS + "+" + _TOK + WS + r"+sshd\[[0-9]+\]:" + WS + r"+(.*)$"
)
# Month (3 characters), time (8), day digits, a space, then the message.
SYSLOG_SSHD_PACKED = "$1$3$2 $4"

# sshd messages, searched anywhere in the message.
FAILED = r"(?U)Failed password for(?: invalid user)? " + _TOK + " from " + _TOK + r" port [0-9]+"
ACCEPTED = r"(?U)Accepted password for " + _TOK + " from " + _TOK + r" port [0-9]+"
SESSION_OPENED = r"(?U)pam_unix\(sshd:session\): session opened for user " + _TOK
SESSION_CLOSED = r"(?U)pam_unix\(sshd:session\): session closed for user " + _TOK

# Password attempts as the allow-list audit finds them anywhere in a line,
# whatever the header, but only when the port is followed by " ssh2".
AUDIT_FAILED = r"(?U)Failed password for (?:invalid user )?" + _TOK + " from " + _TOK + r" port [0-9]+ ssh2"
AUDIT_ACCEPTED = r"(?U)Accepted password for " + _TOK + " from " + _TOK + r" port [0-9]+ ssh2"

# Literal text every match contains; a substring test skips the regex on
# lines that cannot match.
FAILED_HINT = "Failed password for"
ACCEPTED_HINT = "Accepted password for "
SESSION_OPENED_HINT = "pam_unix(sshd:session): session opened for user "
SESSION_CLOSED_HINT = "pam_unix(sshd:session): session closed for user "
