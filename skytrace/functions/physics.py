"""Flight and atmosphere physics as Column expressions.

All functions are null-in, null-out and safe under ANSI mode (no division by zero).
"""

from pyspark.sql import Column, functions as F

FT_PER_M = 1 / 0.3048
LB_TO_KG = 0.453592
MS_TO_KT = 1.94384
MS_TO_FT_MIN = 196.85

# Standard-atmosphere constants: sea-level pressure (hPa), lapse rate (K/m), sea-level
# temperature (K), gravity (m/s2), molar mass of air (kg/mol) and the gas constant.
P0_HPA = 1013.25
TROPOPAUSE_K = 216.65
LAPSE = 0.0065
T0_K = 288.15
G0 = 9.80665
M_AIR = 0.0289644
R_GAS = 8.31432
R_GAS_ROUNDED_FORM = 8.3144598

# Pressure levels of the weather grid (hPa), in listed order.
PRESSURE_LEVELS = [1000, 925, 850, 700, 500, 250, 200, 100]
# Altitudes (m) the point weather service accepts, in listed order.
ALLOWED_ALTITUDES = [-150, -50, -15, -5, 0, 2, 10, 20, 50, 100, 150, 200, 300, 400, 500, 700,
                     850, 1000, 1500, 2000, 2500, 3000, 4000, 5000, 7000, 10000, 15000, 20000]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_c(num), _c(den))


def true_airspeed(horizontal, vertical) -> Column:
    h, v = _c(horizontal), _c(vertical)
    return F.sqrt(h * h + v * v)


def wind_speed(u, v) -> Column:
    u, v = _c(u), _c(v)
    return F.sqrt(u * u + v * v)


def mach(tas, temperature_c) -> Column:
    """Mach number from true airspeed (m/s) and static temperature (deg C)."""
    t_k = _c(temperature_c) + F.lit(273.15)
    sound = F.sqrt(F.lit(1.4 * 287.05) * t_k)
    return F.when(t_k > 0, safe_div(_c(tas), sound))


def specific_humidity(temperature_c, rh_percent, pressure_hpa) -> Column:
    """Specific humidity (kg/kg) from temperature (deg C), relative humidity (%) and pressure."""
    t = _c(temperature_c)
    e = _c(rh_percent) / 100.0 * 6.112 * F.exp(safe_div(17.67 * t, t + 243.5))
    return safe_div(0.622 * e, _c(pressure_hpa) - 0.378 * e)


def rh_over_ice(specific_humidity_kg_kg, pressure_hpa, temperature_c) -> Column:
    """Relative humidity over ice (%), Magnus form over ice with temperature in deg C."""
    q, p, tc = _c(specific_humidity_kg_kg), _c(pressure_hpa), _c(temperature_c)
    e = safe_div(q * p, 0.622 + 0.378 * q)
    es = 6.112 * F.exp(safe_div(22.46 * tc, 272.62 + tc))
    return safe_div(100.0 * e, es)


def altitude_to_pressure(altitude_m, r_gas: float = R_GAS) -> Column:
    """International standard atmosphere pressure (hPa) at an altitude (m)."""
    exponent = G0 * M_AIR / (r_gas * LAPSE)
    return P0_HPA * F.pow(1.0 - LAPSE * _c(altitude_m) / T0_K, F.lit(exponent))


def air_density(altitude_m) -> Column:
    """Density (kg/m3) of the standard atmosphere, isothermal above the tropopause."""
    kelvin = F.greatest(T0_K - LAPSE * _c(altitude_m), F.lit(TROPOPAUSE_K))
    return 100.0 * altitude_to_pressure(altitude_m) * M_AIR / (R_GAS * kelvin)


def altitude_to_pressure_rounded(altitude_m) -> Column:
    """Pressure with the rounded gas constant, rounded half-even to a whole hPa."""
    return F.rint(altitude_to_pressure(altitude_m, R_GAS_ROUNDED_FORM)).cast("int")


def nearest_of(x, values, cast: str = "double") -> Column:
    """Value of ``values`` nearest to x; ties go to the value listed first. Null x gives null."""
    x = _c(x)
    cands = [F.struct(F.abs(x - F.lit(v)).alias("d"), F.lit(i).alias("i"), F.lit(v).cast(cast).alias("v"))
             for i, v in enumerate(values)]
    return F.when(x.isNotNull() & ~F.isnan(x), F.least(*cands).getField("v"))


def pressure_level(pressure) -> Column:
    """Nearest grid pressure level; ties go to the larger level (listed first)."""
    return nearest_of(pressure, PRESSURE_LEVELS, "int")


def allowed_altitude(altitude_m) -> Column:
    """Nearest accepted request altitude, ties to the lower one, then at least 1 m."""
    return F.greatest(nearest_of(altitude_m, ALLOWED_ALTITUDES, "double"), F.lit(1.0))


def clamp(x, lo, hi) -> Column:
    x = _c(x)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def flight_level_number(altitude_m) -> Column:
    """round-half-even(altitude / 0.3048 / 100) as a long."""
    return F.rint(_c(altitude_m) / 0.3048 / 100.0).cast("long")


def flight_level(altitude_m) -> Column:
    """Unpadded flight level text, e.g. 11277.6 m -> 'FL370'."""
    return F.concat(F.lit("FL"), flight_level_number(altitude_m).cast("string"))


def flight_level_padded(altitude_m) -> Column:
    """Flight level with at least three digit places, e.g. 600 m -> 'FL020', -5 -> 'FL-05'."""
    n = flight_level_number(altitude_m)
    return F.when(n.isNotNull(), F.format_string("FL%03d", n))


def flight_level_request(flight_level_text, lo: int = 10, hi: int = 900) -> Column:
    """Digits after 'FL' as an int clamped to [lo, hi]; null when they are not plain digits."""
    digits = F.regexp_extract(_c(flight_level_text), r"^FL([0-9]+)$", 1)
    n = F.when(digits != "", digits.try_cast("long"))
    return clamp(n, lo, hi).cast("int")


def flight_phase(vertical_speed) -> Column:
    v = _c(vertical_speed)
    return F.when(v > 0, "ascend").when(v < 0, "descend").otherwise("cruise")


def contrail_label(prob_percent) -> Column:
    """1 when the contrail probability is at least 50 %, else 0 (null gives 0)."""
    return F.when(_c(prob_percent) >= 50, 1).otherwise(0).cast("int")
