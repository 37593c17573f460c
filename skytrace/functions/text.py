"""Text helpers: code truthiness, route keys, decimal text of doubles, popup labels."""

from pyspark.sql import Column, functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def truthy(code) -> Column:
    """A code counts as given when it is non-null and non-empty."""
    c = _c(code)
    return c.isNotNull() & (F.length(c) > 0)


def route_of(departure_city, arrival_city) -> Column:
    return F.concat_ws(" - ", _c(departure_city), _c(arrival_city))


def route_key(route) -> Column:
    """Lower-cased route with white space removed at both ends and next to every '-'."""
    r = F.lower(_c(route))
    r = F.regexp_replace(r, r"(?U)\s*-\s*", "-")
    return F.regexp_replace(r, r"(?U)^\s+|\s+$", "")


def _let(value: Column, body) -> Column:
    """body(v) with v bound once to value: a one-element transform, so that an intermediate
    used many times below is computed once instead of being copied into every branch."""
    return F.transform(F.array(value), body).getItem(0)


def _digits_and_exponent(s: Column) -> Column:
    """struct(sign, digits, exp): sign, significant digits (no leading or trailing zeros) and
    decimal exponent of a number's text in Spark's or printf's form."""
    parts = F.struct(
        F.regexp_extract(s, r"^(-?)", 1).alias("sign"),
        F.regexp_extract(s, r"^-?([0-9]*)", 1).alias("int_txt"),
        F.regexp_extract(s, r"^-?[0-9]*\.([0-9]*)", 1).alias("frac_txt"),
        F.regexp_extract(s, r"[eE]([+-]?[0-9]+)$", 1).alias("e_part"))

    def split(p):
        all_digits = F.concat(p["int_txt"], p["frac_txt"])
        e_val = F.when(p["e_part"] != "", p["e_part"].try_cast("int")).otherwise(F.lit(0))
        return F.struct(
            p["sign"].alias("sign"),
            F.regexp_replace(F.regexp_replace(all_digits, r"^0+", ""), r"0+$", "").alias("digits"),
            (e_val + F.length(p["int_txt"]) - 1 - F.length(F.regexp_extract(all_digits, r"^(0*)", 1))).alias("exp"))
    return _let(parts, split)


def _render(d) -> Column:
    """Text of (sign, digits, exp): plain for exponents in [-4, 15], else scientific."""
    sign, digits, exp = d["sign"], d["digits"], d["exp"]
    n = F.length(digits)
    int_part = F.when(n > exp + 1, digits.substr(F.lit(1), exp + 1)).otherwise(F.rpad(digits, exp + 1, "0"))
    frac_part = F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0"))
    plain_big = F.concat(sign, int_part, F.lit("."), frac_part)
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mant = F.when(n > 1, F.concat(digits.substr(1, 1), F.lit("."), digits.substr(F.lit(2), n))).otherwise(digits)
    abs_exp = F.abs(exp).cast("string")
    exp_txt = F.concat(F.when(exp < 0, "-").otherwise("+"),
                       F.when(F.abs(exp) < 10, F.concat(F.lit("0"), abs_exp)).otherwise(abs_exp))
    scientific = F.concat(sign, mant, F.lit("e"), exp_txt)
    return (F.when((exp >= 0) & (exp < 16), plain_big)
            .when((exp < 0) & (exp >= -4), plain_small)
            .otherwise(scientific))


def double_text(x) -> Column:
    """Shortest decimal text that reads back as the same double, in the usual scripting form:
    plain notation for 1e-4 <= |x| < 1e16, exponent form otherwise ('9.49e-05', '1e+16').
    Starts from Spark's text of the double; when that carries 17 or more digits a 15- or
    16-digit rounding is tried and kept if it reads back exactly."""
    x = _c(x)

    def choose(v):
        a = _digits_and_exponent(v["s"])
        b = _digits_and_exponent(v["short"])
        c = _digits_and_exponent(v["longer"])

        def pick(t):
            n = F.length(t["a"]["digits"])
            use_short = (n >= 17) & (v["short"].try_cast("double") == v["x"])
            use_longer = ~use_short & (n >= 18) & (v["longer"].try_cast("double") == v["x"])
            return _render(F.when(use_short, t["b"]).when(use_longer, t["c"]).otherwise(t["a"]))
        return _let(F.struct(a.alias("a"), b.alias("b"), c.alias("c")), pick)

    staged = F.struct(x.alias("x"), x.cast("string").alias("s"), F.format_string("%.15e", x).alias("short"),
                      F.format_string("%.16e", x).alias("longer"))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(x == 0, F.when(x.cast("string").startswith("-"), "-0.0").otherwise("0.0"))
            .otherwise(_let(staged, choose)))


def label_line(name: str, value: Column, first: bool = False) -> Column:
    prefix = "" if first else "<br>"
    return F.concat(F.lit(f"{prefix}<b>{name}:</b> "), F.coalesce(value, F.lit("N/A")))


def strip_ws(c) -> Column:
    """White space removed at both ends (Unicode white space, like str.strip)."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")
