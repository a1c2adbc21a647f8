"""Incidents and attack chains worked out one address at a time, in plain Python."""

from datetime import timedelta

PAUSE = timedelta(minutes=30)
FAILED, PROBE, LOGIN = "failed", "probe", "login"


def incidents(events):
    """``events``: (address, time, kind) tuples; returns one tuple per incident."""
    found = []
    for ip in {e[0] for e in events}:
        times = sorted((t, kind) for a, t, kind in events if a == ip)
        hostile = [e for e in times if e[1] != LOGIN]
        groups = []
        for event in hostile:
            if groups and event[0] - groups[-1][-1][0] < PAUSE:
                groups[-1].append(event)
            else:
                groups.append([event])
        for group in groups:
            start, end = group[0][0], group[-1][0]
            logins = sum(kind == LOGIN and start <= t < end + PAUSE for t, kind in times)
            kinds = [kind for _, kind in group]
            found.append((ip, start, end, kinds.count(FAILED), kinds.count(PROBE), logins))
    return found
