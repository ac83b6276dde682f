"""Column names, level domains and thresholds of the crash study.

These are the only place where accident column names and their listed levels
live; the operators take them as arguments.
"""

from __future__ import annotations

# The eight rider measures that arrive as text and are typed as double.
RIDER_NUMBERS = [
    "Biker_Age",
    "Riding_Experience",
    "Daily_Travel_Distance",
    "Traffic_Density",
    "Speed_Limit",
    "Bike_Speed",
    "Number_of_Vehicles",
    "Biker_Alcohol",
]

# Rider category columns with their listed levels, in the study's display order.
RIDER_CATEGORIES = {
    "Biker_Occupation": ["Student", "Service", "Business", "Others"],
    "Biker_Education_Level": ["Less than high school", "High school", "Above high school"],
    "Talk_While_Riding": ["Never", "Sometimes", "Regularly"],
    "Smoke_While_Riding": ["Never", "Sometimes", "Regularly"],
    "Wearing_Helmet": ["No", "Yes"],
    "Motorcycle_Ownership": ["Bought with own money", "Inherited"],
    "Valid_Driving_License": ["No", "Yes"],
    "Bike_Condition": ["Old", "New"],
    "Road_Type": ["City Road", "Highway", "Village Road"],
    "Road_condition": ["Dry", "Wet"],
    "Weather": ["Clear", "Foggy", "Rainy"],
    "Time_of_Day": ["Morning", "Noon", "Afternoon", "Evening", "Night"],
}

# Severity levels, most severe first; their 1-based position is severity_rank.
SEVERITY_LEVELS = ["Severe Accident", "Moderate Accident", "No Accident"]
SEVERE = "Severe Accident"

# Rider age bands on right-closed intervals: (0,20], (20,30], (30,40], (40,100].
AGE_EDGES = [0, 20, 30, 40, 100]
AGE_BANDS = ["<20", "20-29", "30-39", "40+"]

# Fatal-crash age bands on right-closed intervals: (0,20], ..., (60,100].
FATAL_AGE_EDGES = [0, 20, 30, 40, 50, 60, 100]
FATAL_AGE_BANDS = ["<20", "20-29", "30-39", "40-49", "50-59", "60+"]

# Documented ranges of the number-as-text columns (closed), used by the audits.
NUMBER_RANGES = {
    ("rider_crashes", "Biker_Age"): (15, 70),
    ("rider_crashes", "Riding_Experience"): (0, 30),
    ("rider_crashes", "Daily_Travel_Distance"): (0, 150),
    ("rider_crashes", "Traffic_Density"): (1, 8),
    ("rider_crashes", "Speed_Limit"): (40, 80),
    ("rider_crashes", "Bike_Speed"): (20, 120),
    ("rider_crashes", "Number_of_Vehicles"): (1, 8),
    ("rider_crashes", "Biker_Alcohol"): (0, 1),
    ("fatal_persons", "age"): (0, 120),
    ("fatal_persons", "hour"): (0, 23),
    ("fatal_persons", "month"): (1, 12),
    ("crash_reports", "year"): (2007, 2021),
}

# Speeding: speed over the limit by more than this share of the limit.
SPEEDING_TOLERANCE = 0.10
# Novice riders have less than this many years of riding.
NOVICE_YEARS = 2

# Fatal-crash person records.
FATAL_REQUIRED = ["a_body", "age", "hour", "month", "a_roadfc", "driver_factor", "a_ru"]
FATAL_NUMBERS = ["age", "hour", "month"]
# Body types that count as motorcycles, matched anywhere in a_body ignoring case.
MOTORCYCLE_BODIES = ["Motorcycle", "Moped", "All-Terrain"]
DRIVER_FACTORS = ["speeding_driver_involved", "drunk_driver_involved", "other"]
AREAS = ["Rural", "Urban"]

# Collision reports.
REPORT_REQUIRED = ["year", "vehicle_info", "accident_intensity"]
# Motorcycle collisions name the motorcycle in one of these spellings (case-sensitive).
MOTORCYCLE_WORDS = ["Motorcycle", "motorcycle"]
DEATH = "Death"
INTENSITY_LEVELS = ["Death", "Grievous Injury", "Simple Injury", "Property Damage"]

# Landed schemas of the raw tables (every measure still text), as streams read them.
RAW_SCHEMAS = {
    "rider_crashes": "record_id bigint, "
    + ", ".join(f"{c} string" for c in RIDER_NUMBERS + list(RIDER_CATEGORIES) + ["Accident_Severity"]),
    "crash_reports": "report_id bigint, source string, district string, year string, vehicle_info string, "
    "accident_intensity string, narrative string, received_at timestamp_ntz",
    "fatal_persons": "person_id bigint, st_case bigint, veh_no int, per_no int, a_body string, age string, "
    "hour string, month string, a_roadfc string, driver_factor string, a_ru string, sex string, a_ptype string",
}
