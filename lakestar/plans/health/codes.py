"""Fixed code lists of the health-and-environment schema."""

# Census regions: code -> name.
REGIONS = {1: "Northeast", 2: "Midwest", 3: "South", 4: "West"}

# States (exact names as the monitors report them) in each census region.
REGION_STATES = {
    1: ["Maine", "New Hampshire", "Vermont", "Massachusetts", "Rhode Island", "Connecticut",
        "New York", "New Jersey", "Pennsylvania"],
    2: ["Ohio", "Michigan", "Indiana", "Wisconsin", "Illinois", "Minnesota", "Iowa", "Missouri",
        "North Dakota", "South Dakota", "Nebraska", "Kansas"],
    3: ["Delaware", "Maryland", "District Of Columbia", "Virginia", "West Virginia", "Kentucky",
        "North Carolina", "South Carolina", "Tennessee", "Georgia", "Florida", "Alabama",
        "Mississippi", "Arkansas", "Louisiana", "Texas", "Oklahoma"],
    4: ["Montana", "Idaho", "Wyoming", "Colorado", "New Mexico", "Arizona", "Utah", "Nevada",
        "California", "Oregon", "Washington", "Alaska", "Hawaii"],
}
STATE_REGION = {s: r for r, states in REGION_STATES.items() for s in states}

# Monitor parameter name (trimmed) -> monthly weather column, in table order.
WEATHER_PARAMETERS = {
    "PM2.5 - Local Conditions": "aqi_prev_month_avg",
    "Outdoor Temperature": "temp_prev_month_avg",
    "Barometric pressure": "press_prev_month_avg",
    "Relative Humidity": "rh_prev_month_avg",
    "Dew Point": "dew_point_month_avg",
    "Wind Speed - Resultant": "wind_speed_prev_month_avg",
    "Wind Direction - Resultant": "wind_direction_prev_month_avg",
}

# The same parameters as columns of the wide daily table.
DAILY_PARAMETERS = {
    "PM2.5 - Local Conditions": "pm25",
    "Outdoor Temperature": "temperature",
    "Barometric pressure": "pressure",
    "Relative Humidity": "humidity",
    "Dew Point": "dew_point",
    "Wind Speed - Resultant": "wind_speed",
    "Wind Direction - Resultant": "wind_direction",
}

PM25 = "PM2.5 - Local Conditions"
# Particulate feed and the one pollutant standard kept from it.
PARTICULATE_FEED = "88101"
PARTICULATE_STANDARD = "PM25 24-hour 2012"

# Adult condition flags filled from the child flag asking about the same
# condition when the adult answer is missing: adult -> child.
ADULT_FROM_CHILD = {
    "LAHCA1": "LAHCC1", "LAHCA2": "LAHCC2", "LAHCA13": "LAHCC5", "LAHCA6": "LAHCC6",
    "LAHCA14A": "LAHCC7A", "LAHCA15": "LAHCC8", "LAHCA17": "LAHCC9", "LAHCA5": "LAHCC10",
    "LAHCA90": "LAHCC90", "LAHCA91": "LAHCC91",
}

# Code-book text of the condition flags; the other ten flags have none.
PROBLEM_DESCRIPTIONS = {
    "LAHCA1": "vision problem",
    "LAHCA2": "hearing problem",
    "LAHCA3": "arthritis; rheumatism",
    "LAHCA4": "back/neck problem",
    "LAHCA5": "fracture; bone/joint injury",
    "LAHCA6": "other injury",
    "LAHCA7": "heart problem",
    "LAHCA8": "stroke",
    "LAHCA9": "hypertension; high blood pressure",
    "LAHCA10": "diabetes",
    "LAHCA11": "lung/breathing problem; asthma; emphysema",
    "LAHCA12": "cancer",
    "LAHCA13": "birth defect",
    "LAHCA15": "other developmental problem; cerebral palsy",
    "LAHCA16": "senility; dementia; Alzheimer's",
    "LAHCA17": "depression; anxiety; emotional problem",
    "LAHCA18": "weight problem; overweight; obesity",
    "LAHCA90": "Other 1",
    "LAHCA91": "Other 2",
    "LAHCA19_": "missing limbs (fingers, toes, digits); amputee",
    "LAHCA20_": "musculoskeletal system; connective tissue",
    "LAHCA21_": "circulation problem; circulatory system; blood clots",
    "LAHCA22_": "endocrine; nutritional; metabolic",
    "LAHCA23_": "nervous system; sensory organ condition",
    "LAHCA24_": "digestion",
    "LAHCA25_": "genitourinary system",
    "LAHCA26_": "skin; subcutaneous system",
    "LAHCA27_": "blood; blood-forming organ",
    "LAHCA28_": "benign tumor; cyst",
    "LAHCA29_": "alcohol; drugs; substance abuse",
    "LAHCA30_": "mental illness; ADD; bipolar; schizophrenia",
    "LAHCA31_": "surgical after-effects; medical treatment; operation; surgery",
    "LAHCA32_": "elderly; old age; aging",
    "LAHCA33_": "fatigue; tiredness; weakness",
    "LAHCA34_": "pregnancy",
    "LAHCA14A": "intellectual disability; mental retardation",
    "LAHCC3": "speech problem",
    "LAHCC4": "asthma; breathing problem",
    "LAHCC11": "epilepsy; seizure",
    "LAHCC12": "learning disability",
    "LAHCC13": "attention deficit/hyperactivity disorder; ADD/ADHD",
}
