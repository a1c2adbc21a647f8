"""Plain-Python parsers for the two log formats, written independently of the
Spark code, used as brute-force references in the tests."""

import re
from datetime import datetime, timezone

WEB = re.compile(r'^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) [^"]+" ([0-9]{3}) ([0-9]+|-)')
WEB_TIME = re.compile(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}")
HEADER = re.compile(r"^(\w{3})\s+([0-9]+)\s+([0-9]{2}:[0-9]{2}:[0-9]{2})\s+\S+\s+sshd\[[0-9]+\]:\s+(.*)$", re.S)
FAILED = re.compile(r"Failed password for(?: invalid user)? (\S+) from (\S+) port [0-9]+")
ACCEPTED = re.compile(r"Accepted password for (\S+) from (\S+) port [0-9]+")
OPENED = re.compile(r"pam_unix\(sshd:session\): session opened for user (\S+)")
CLOSED = re.compile(r"pam_unix\(sshd:session\): session closed for user (\S+)")
AUDIT_FAILED = re.compile(r"Failed password for (?:invalid user )?(\S+) from (\S+) port [0-9]+ ssh2")
AUDIT_ACCEPTED = re.compile(r"Accepted password for (\S+) from (\S+) port [0-9]+ ssh2")


def parse_web(line):
    m = WEB.match(line.strip())
    return m.groups() if m else None


def web_time(text, to_utc=False):
    if not WEB_TIME.fullmatch(text):
        return None
    try:
        t = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    if to_utc:
        t = t.astimezone(timezone.utc)
    return t.replace(tzinfo=None)


def clean_web(fields, to_utc=False):
    ip, ts, method, url, status, size = fields
    n = 0 if size == "-" else int(size)
    return (ip, web_time(ts, to_utc), method, url, int(status), n if n < 2**63 else None)


def parse_header(line, year=2026):
    m = HEADER.match(line.strip())
    if not m:
        return None
    mon, day, hms, msg = m.groups()
    try:
        t = datetime.strptime(f"{year} {mon} {day} {hms}", "%Y %b %d %H:%M:%S")
    except ValueError:
        t = None
    return t, msg


def classify(msg):
    """(source_ip, action, target_user) or None."""
    f, a, o, c = FAILED.search(msg), ACCEPTED.search(msg), OPENED.search(msg), CLOSED.search(msg)
    ip = a.group(2) if a else (f.group(2) if f else None)
    if c:
        return ip, "Session Closed", c.group(1)
    if o:
        return ip, "Session Opened", o.group(1)
    if a:
        return ip, "Successful Login", a.group(1)
    if f:
        return ip, "Failed Login", f.group(1)
    return None


def clean_auth(line, year=2026):
    h = parse_header(line, year)
    if h is None:
        return None
    c = classify(h[1])
    if c is None:
        return None
    ip, action, user = c
    return (h[0], ip or "127.0.0.1", action, user if user is not None else "Unknown", h[1])


def attempts(line):
    line = line.replace("�", "").strip()
    out = []
    f = AUDIT_FAILED.search(line)
    if f:
        out.append((f.group(2), f.group(1), False, line))
    a = AUDIT_ACCEPTED.search(line)
    if a:
        out.append((a.group(2), a.group(1), True, line))
    return out


def web_reason(line):
    p = parse_web(line)
    if p is None:
        return "no_match"
    return "bad_time" if web_time(p[1]) is None else None


def auth_reason(line, year=2026):
    h = parse_header(line, year)
    if h is None:
        return "no_match"
    if classify(h[1]) is None:
        return "no_action"
    return "bad_time" if h[0] is None else None
