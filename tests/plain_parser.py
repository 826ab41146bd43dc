"""A slow, plain-Python reading of the message-file rules, used only to check the Spark parser."""

import base64
import calendar
import re

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
ZONES = {"ut": 0, "gmt": 0, "est": -5, "edt": -4, "cst": -6, "cdt": -5, "mst": -7, "mdt": -6, "pst": -8, "pdt": -7}
LOCAL = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
LABEL = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-")


def is_message_path(path):
    prefix = "file:/archive/"
    if not path.startswith(prefix):
        return False
    rest = path[len(prefix):].split("/")
    return len(rest) == 2 and rest[0] in list("12345678") and rest[1].endswith(".txt")


def text_of(content):
    text = bytes(content).decode("utf-8", "replace").replace("\r\n", "\n").replace("\r", "\n")
    return text[:-1] if text.endswith("\n") else text


def headers_of(text):
    lines = text.split("\n")
    block = []
    for line in lines:
        if line == "":
            break
        if line[:1] in (" ", "\t") and block:
            block[-1] += line
        else:
            block.append(line)
    found = {}
    for line in block:
        if ":" not in line:
            continue
        name, value = line.split(":", 1)
        found.setdefault(name.lower(), []).append(value.lstrip(" \t"))
    return found


def split_outside_quotes(value):
    pieces, cur, quoted = [], "", False
    for ch in value:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            pieces.append(cur)
            cur = ""
        else:
            cur += ch
    pieces.append(cur)
    return [p.strip(" \t") for p in pieces]


def valid_bare(addr):
    if addr.count("@") != 1:
        return False
    local, domain = addr.split("@")
    if not local or not set(local) <= LOCAL:
        return False
    labels = domain.split(".")
    return all(lab and set(lab) <= LABEL for lab in labels)


def valid_address(piece):
    if valid_bare(piece):
        return True
    if not piece.endswith(">") or "<" not in piece:
        return False
    lt = piece.rindex("<")
    inner, name = piece[lt + 1 : -1], piece[:lt].rstrip(" \t")
    if not valid_bare(inner):
        return False
    if name == "":
        return True
    if name.startswith('"'):
        return name.endswith('"') and len(name) >= 2 and '"' not in name[1:-1]
    words = re.split(r"[ \t]+", name)
    bad = set('"<>()@,;:\\[]')
    return all(w and not (set(w) & bad) and not any(c.isspace() for c in w) for w in words)


def first_address(value):
    if value is None:
        return None
    piece = split_outside_quotes(value)[0]
    return piece if valid_address(piece) else None


def sender_of(h):
    if "from" in h:
        return first_address(h["from"][0])
    if "sender" in h:
        return first_address(h["sender"][0])
    return None


def recipients_of(h):
    pieces = []
    for name in ("to", "cc", "bcc"):
        for v in h.get(name, []):
            pieces.extend(split_outside_quotes(v))
    if not pieces or not all(valid_address(p) for p in pieces):
        return []
    return sorted(set(pieces))


WORD = re.compile(r"=\?([^?\s]+)\?([BbQq])\?([^?\s]*)\?=")


def decode_word(charset, enc, payload):
    try:
        if enc in "Bb":
            raw = base64.b64decode(payload + "=" * (-len(payload) % 4), validate=True)
        else:
            raw = bytearray()
            i, p = 0, payload.replace("_", " ")
            while i < len(p):
                if p[i] == "=" and i + 2 < len(p) + 0 and re.fullmatch(r"[0-9A-Fa-f]{2}", p[i + 1 : i + 3]):
                    raw.append(int(p[i + 1 : i + 3], 16))
                    i += 3
                else:
                    raw.extend(p[i].encode("ascii"))
                    i += 1
            raw = bytes(raw)
        return raw.decode(charset.split("*")[0], "replace")
    except Exception:
        return None


def subject_of(h):
    if "subject" not in h:
        return None
    s = h["subject"][0]
    out, pos, prev_word = [], 0, False
    for m in WORD.finditer(s):
        gap = s[pos : m.start()]
        dec = decode_word(*m.groups())
        if dec is None:
            out.append(gap + m.group(0))
            prev_word = False
        else:
            if not (prev_word and gap.strip(" \t") == ""):
                out.append(gap)
            out.append(dec)
            prev_word = True
        pos = m.end()
    out.append(s[pos:])
    return "".join(out)


DATE = re.compile(
    r"^[ \t]*(?:(mon|tue|wed|thu|fri|sat|sun)[ \t]*,[ \t]*)?(\d{1,2})[ \t]+([a-z]{3})[ \t]+(\d{4}|\d{2})[ \t]+"
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?[ \t]+([+-]\d{4}|[a-z]{2,3})[ \t]*(?:\([^()]*\))?[ \t]*$",
    re.IGNORECASE,
)


def sent_ts_of(h):
    if "date" not in h:
        return None
    m = DATE.match(h["date"][0])
    if not m:
        return None
    _, d, mon, y, hh, mi, ss, zone = m.groups()
    if mon.lower() not in MONTHS:
        return None
    month = MONTHS.index(mon.lower()) + 1
    year = int(y) if len(y) == 4 else (2000 + int(y) if int(y) < 50 else 1900 + int(y))
    day, hh, mi, ss = int(d), int(hh), int(mi), int(ss or 0)
    if not (1 <= day <= calendar.monthrange(year, month)[1]) or hh > 23 or mi > 59 or ss > 60:
        return None
    if zone[0] in "+-":
        if int(zone[3:]) > 59:
            return None
        off = (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 3600 + int(zone[3:]) * 60)
    elif zone.lower() in ZONES:
        off = ZONES[zone.lower()] * 3600
    else:
        return None
    return calendar.timegm((year, month, day, hh, mi, 0, 0, 0, 0)) + ss - off


def parse(path, content):
    text = text_of(content)
    h = headers_of(text)
    first = lambda n: h[n][0] if n in h else None
    joined = lambda n: ", ".join(h[n]) if n in h else None
    return {
        "msg_key": path,
        "text": text,
        "email_id": first("message-id"),
        "from_hdr": first("from"),
        "to_hdr": joined("to"),
        "cc_hdr": joined("cc"),
        "bcc_hdr": joined("bcc"),
        "subject_raw": first("subject"),
        "date_hdr": first("date"),
        "sender": sender_of(h),
        "recipients": recipients_of(h),
        "subject": subject_of(h),
        "sent_ts": sent_ts_of(h),
    }
