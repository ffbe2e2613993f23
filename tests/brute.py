"""Plain-Python brute-force versions of the jobs, used to check the Spark results."""

from __future__ import annotations

import datetime as dt
import unicodedata

OPEN_END = dt.datetime(9999, 12, 31)
TRACKED = ("name", "email", "phone")


def _null_low(v):
    return (0, "") if v is None else (1, v)


def kept_per_file(rows):
    """{file_name: (batch_ts, {customer_id: row})} with the load's tie rule."""
    files = {}
    for r in rows:
        t, kept = files.setdefault(r["file_name"], (r["batch_ts"], {}))
        rank = (r["updated_at"], *[_null_low(r[c]) for c in TRACKED])
        cur = kept.get(r["customer_id"])
        if cur is None or rank > cur[0]:
            kept[r["customer_id"]] = (rank, r)
    return files


def scd2_loads(history_rows, feed_rows, after=None):
    """The history after loading every feed file (load time > ``after``) one by one."""
    by_key = {}
    out = []
    for h in history_rows:
        row = dict(h)
        out.append(row)
        by_key.setdefault(row["target_customer_id"], []).append(row)
    files = kept_per_file(feed_rows)
    for name in sorted(files, key=lambda f: (files[f][0], f)):
        t, kept = files[name]
        if after is not None and t <= after:
            continue
        for key, (_rank, r) in kept.items():
            opens = [h for h in by_key.get(key, []) if h["active_status"] == "Y"]
            vals = tuple(r[c] for c in TRACKED)
            if any((h["target_name"], h["target_email"], h["target_phone"]) == vals for h in opens):
                continue
            for h in opens:
                h["active_status"] = "N"
                h["end_date"] = t
            new = {"target_customer_id": key, "target_name": r["name"], "target_email": r["email"],
                   "target_phone": r["phone"], "target_batch_id": r["batch_id"], "active_status": "Y",
                   "start_date": t, "end_date": OPEN_END}
            out.append(new)
            by_key.setdefault(key, []).append(new)
    return out


def email_key(v):
    if v is None:
        return None
    # Unicode White_Space, listed out so the check does not share the library's constant.
    white = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    k = unicodedata.normalize("NFKC", v).strip(white).lower()
    return k or None


def phone_key(v):
    if v is None:
        return None
    digits = "".join(ch for ch in v if "0" <= ch <= "9")
    if len(digits) == 11 and digits.startswith("1"):
        digits = digits[1:]
    return digits if len(digits) == 10 else None


def clusters(rows):
    """{customer_id: (cluster_id, size)} by union-find over shared e-mail or phone keys."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        parent.setdefault(r["customer_id"], r["customer_id"])
    for r in rows:
        for k in (("e", email_key(r["email"])), ("p", phone_key(r["phone"]))):
            if k[1] is None:
                continue
            if k in owner:
                union(owner[k], r["customer_id"])
            else:
                owner[k] = r["customer_id"]
    roots = {c: find(c) for c in parent}
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {c: (root, sizes[root]) for c, root in roots.items()}
