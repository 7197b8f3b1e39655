"""Fixed vocabularies and patterns of the registry rules.

These values define results, so they are stated here once, in natural order.
"""

# Phone number anywhere in a name: +91, or a 0 followed by 9-10 digits, or 3-3-4
# digits separated by '-', '.' or white space.
PHONE_PATTERN = r"(\+91|\b0\d{9,10}\b|\b\d{3}[-.\s]\d{3}[-.\s]\d{4}\b)"

# Street-address words, whole word, any case.
ADDRESS_PATTERN = r"(?i)\b(sector|road|street|nagar|colony|near|ward|block|gate|marg|chowk|bazar|plot|flat|floor)\b"

# Facility words, whole word, any case, inner space optional.
FACILITY_PATTERN = r"(?i)\b(hospital|clinic|medical|health\s*cent(re|er)|nursing\s*home|dispensary|PHC|CHC|diagnostic)\b"

# Keywords of health-related place categories (substring of the lower-cased category).
PLACE_KEYWORDS = ["health", "hospital", "clinic", "medical", "pharmacy", "dentist", "doctor",
                  "nursing", "diagnostic"]

# Map amenities that count as health facilities (exact, case-sensitive).
HEALTH_AMENITIES = ["hospital", "clinic", "doctors", "pharmacy", "dentist", "health_centre"]

# Map tags projected into the map-elements lookup, with their column names.
MAP_TAGS = [("name", "name"), ("name:en", "name_en"), ("amenity", "amenity"),
            ("healthcare", "healthcare"), ("operator", "operator"), ("beds", "beds"),
            ("emergency", "emergency"), ("addr:city", "addr_city"), ("addr:state", "addr_state")]

# Imaging terms merged into one capability name.
IMAGING_PATTERN = r"(?i)diagnostic.*imaging.*(ct|mri)"
IMAGING_NAME = "Diagnostic Imaging (CT and MRI)"

# Text columns cleaned by the registry cleaning step (source_types is handled apart).
TEXT_COLUMNS = ["name", "description", "address_city", "address_stateOrRegion", "address_country",
                "specialties", "equipment", "procedure", "source_ids", "source_urls",
                "organization_type", "capability", "cluster_id"]

# Columns a correction model may rewrite.
CORRECTABLE_COLUMNS = ["name", "organization_type", "capability", "address_city",
                       "address_stateOrRegion", "description"]

# Capability flags of the facility mart.
FACILITY_FLAGS = ["has_icu", "has_maternity", "has_emergency", "has_oncology", "has_trauma", "has_nicu"]

# Capabilities with a score and level column in the facility mart.
REFERRAL_CAPABILITIES = ["icu", "emergency", "maternity", "oncology", "trauma", "nicu",
                         "cardiology", "surgery"]

# Trust signals of the facility mart, 0-10.
TRUST_SIGNALS = ["ts_branding", "ts_social", "ts_activity", "ts_engagement", "ts_estab",
                 "ts_info", "ts_staff", "trust_score_overall"]

# Profiled registry fields: (key, label, critical).
PROFILE_FIELDS = [
    ("name", "Name", True),
    ("description", "Description", False),
    ("capability", "Capability", True),
    ("source_types", "Source Types", True),
    ("source_ids", "Source IDs", False),
    ("latitude", "Latitude", True),
    ("longitude", "Longitude", True),
    ("specialties", "Specialties", False),
    ("equipment", "Equipment", False),
    ("procedure", "Procedure", False),
    ("address_city", "City", False),
    ("address_stateOrRegion", "State", False),
    ("address_country", "Country", False),
    ("organization_type", "Organization Type", False),
    ("facility_id", "Facility ID", True),
]

# Registry list columns split into tags.
LIST_COLUMNS = ["specialties", "equipment", "procedure", "source_types", "source_ids"]
