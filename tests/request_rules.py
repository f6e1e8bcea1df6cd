"""Plain-Python statement of the request rules, used to check the Spark versions.

It parses each body with the standard library (strictly: NaN and Infinity rejected)
and applies the rules one request at a time; it is only meant for small test tables.
"""

from __future__ import annotations

import json
import math
import re

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_BAD = object()


def _reject(token):
    raise ValueError(token)


def parse(body):
    try:
        return json.loads(body, parse_constant=_reject)
    except (ValueError, TypeError):
        return _BAD


def body_class(v):
    if v is _BAD or not v:
        return "empty"
    if not isinstance(v, dict):
        return "not_object"
    return "object"


def strict_error(v, features):
    cls = body_class(v)
    if cls != "object":
        return cls
    missing = sorted(set(features) - set(v))
    if missing:
        return "missing:" + ",".join(missing)
    for f in features:
        x = v[f]
        if x is None:
            return f"null:{f}"
        if isinstance(x, (str, list, dict)):
            return f"non_numeric:{f}"
    return None


def extra_keys(v, features):
    if body_class(v) != "object":
        return None
    return sorted(set(v) - set(features))


def as_number(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        t = x.strip()
        if NUMBER.match(t):
            return float(t)
    return None


def typed_violations(v, fields):
    cls = body_class(v)
    if cls != "object":
        return [f"body:{cls}"]
    out = []
    for f in fields:
        if f not in v:
            out.append(f"{f}:missing")
            continue
        num = as_number(v[f])
        if num is None:
            out.append(f"{f}:not_number")
        elif num < 0:
            out.append(f"{f}:negative")
    return out


def envelope_error(v, cap):
    if v is _BAD or not isinstance(v, dict):
        return "not_object"
    if "instances" not in v:
        return "no_instances"
    inst = v["instances"]
    if not isinstance(inst, list):
        return "not_list"
    if not inst:
        return "empty"
    if len(inst) > cap:
        return "too_many"
    return None


def logistic(z):
    if z >= 0:
        return 1.0 / (1.0 + math.exp(-z))
    e = math.exp(z) if z > -745 else 0.0
    return e / (1.0 + e)


def score_request(request_id, body, features, coefficients, intercept, version, cap=1000):
    v = parse(body)
    rows = []
    if isinstance(v, dict) and "instances" in v:
        err = envelope_error(v, cap)
        if err is not None:
            return [(request_id, None, None, None, None, err, version)]
        items = list(enumerate(v["instances"]))
    else:
        items = [(0, v)]
    for i, inst in items:
        err = strict_error(inst, features)
        if err is not None:
            rows.append((request_id, i, None, None, None, err, version))
            continue
        z = intercept + sum(w * as_number(inst[f]) for f, w in zip(features, coefficients))
        p = logistic(z)
        label = "diabetes" if p >= 0.5 else "no_diabetes"
        conf = p if p >= 0.5 else 1 - p
        rows.append((request_id, i, round(p, 4), label, round(conf, 4), None, version))
    return rows


def records(request_id, body):
    v = parse(body)
    if v is _BAD:
        return [(request_id, None, None, True)]
    if isinstance(v, list):
        return [(request_id, i, e, False) for i, e in enumerate(v)]
    return [(request_id, 0, v, False)]
