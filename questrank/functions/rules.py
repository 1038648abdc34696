"""Rule tables of the context and device scoring, as plain data.

Every keyword here is matched against an item's whole ``genres`` text; the
scoring functions in ``functions.context`` and ``operators.devices`` turn
these tables into column expressions, so callers may pass their own tables.
"""

from __future__ import annotations

# Default context weights (before a request's overrides and rescaling).
CONTEXT_WEIGHTS = {
    "content": 0.35, "device": 0.25, "time": 0.10, "location": 0.10,
    "mood": 0.10, "weather": 0.05, "history": 0.05,
}

# Daypart genre factors of context re-ranking: daypart -> [(keyword, factor)].
TIME_FACTORS = {
    "morning": [("Puzzle", 1.3), ("Strategy", 1.2), ("Casual", 1.2), ("Simulation", 1.1),
                ("Educational", 1.2), ("Action", 0.8), ("Horror", 0.6)],
    "afternoon": [("Action", 1.1), ("Adventure", 1.1), ("RPG", 1.1), ("Sports", 1.2),
                  ("Racing", 1.2), ("Shooter", 1.1)],
    "evening": [("RPG", 1.3), ("Adventure", 1.2), ("Action", 1.1), ("Story", 1.2),
                ("Simulation", 1.1), ("Indie", 1.1)],
    "night": [("Horror", 1.4), ("Indie", 1.2), ("Casual", 1.2), ("Relaxing", 1.3),
              ("Visual Novel", 1.2), ("Action", 0.8), ("Sports", 0.7)],
}

# Daypart genres of the preference scorer (+0.05 each, case-sensitive match).
DAYPART_BOOSTS = {
    "morning": ["Puzzle", "Casual", "Strategy"],
    "afternoon": ["Action", "Adventure", "RPG"],
    "evening": ["RPG", "Adventure", "Simulation"],
    "night": ["Horror", "Adventure", "Indie"],
}

# Location rules: location -> (blocked keywords, boosted keywords, base factor).
LOCATION_RULES = {
    "home": ([], [], 1.0),
    "work": (["Horror", "Action", "Shooter", "Violence"], ["Puzzle", "Casual", "Strategy"], 0.6),
    "public": (["Horror", "Adult"], ["Casual", "Puzzle", "Card"], 0.8),
    "travel": (["VR"], ["Casual", "Puzzle", "Mobile-friendly", "Indie"], 0.9),
}
LOCATION_BLOCKED_FACTOR = 0.3
LOCATION_BOOSTED_FACTOR = 1.2

# Weather rules: weather -> (boosted keywords, reduced keywords).
WEATHER_RULES = {
    "sunny": (["Sports", "Racing", "Adventure", "Casual"], ["Horror", "Dark"]),
    "rainy": (["Puzzle", "Strategy", "RPG", "Simulation", "Story"], ["Sports", "Racing"]),
    "snowy": (["Adventure", "RPG", "Cozy", "Casual", "Simulation"], []),
    "cloudy": (["Indie", "Strategy", "Simulation"], []),
    "stormy": (["Horror", "Action", "Adventure", "Dramatic"], ["Casual", "Sports"]),
}
WEATHER_FACTORS = (1.15, 0.9)

# Mood rules: mood -> (boosted keywords, reduced keywords).
MOOD_RULES = {
    "happy": (["Casual", "Party", "Comedy", "Colorful", "Adventure"], ["Horror", "Dark", "Difficult"]),
    "sad": (["Story", "Adventure", "Emotional", "Music", "Relaxing"], ["Horror", "Action", "Competitive"]),
    "angry": (["Action", "Fighting", "Shooter", "Competitive"], ["Puzzle", "Casual", "Slow"]),
    "tired": (["Casual", "Relaxing", "Puzzle", "Simple", "Idle"], ["Action", "Horror", "Competitive", "Complex"]),
    "excited": (["Action", "Adventure", "Racing", "Sports", "Multiplayer"], ["Slow", "Puzzle"]),
    "relaxed": (["Simulation", "Casual", "Sandbox", "Building", "Farming"], ["Horror", "Stressful", "Competitive"]),
    "stressed": (["Casual", "Relaxing", "Simple", "Music", "Zen"], ["Horror", "Difficult", "Competitive", "Complex"]),
}
MOOD_FACTORS = (1.25, 0.7)

# Context defaults when a request leaves a field null.
DEFAULT_DAYPART = "afternoon"
DEFAULT_LOCATION = "home"
DEFAULT_WEATHER = "sunny"
DEFAULT_MOOD = "relaxed"

# Wording of explanations.
RAISED_BY, AND = "Chosen because it suits %s.", " and "
NOTHING_RAISED = "Close to what you asked for."
DEVICE_MEETS = "Your device meets %d %% of what it needs."

# Device form labels, in form order.
DEVICE_TYPES = ["PC Desktop", "Laptop", "Gaming Laptop", "Phone", "Tablet", "Console (PS/Xbox)",
                "Steam Deck", "VR Headset"]
CPU_TIERS = ["Entry Level (i3/Ryzen 3, older)", "Mid Range (i5/Ryzen 5)", "High End (i7/Ryzen 7)",
             "Ultra (i9/Ryzen 9)"]
GPU_TIERS = ["Integrated (Intel HD/UHD)", "Entry Level (GT 1030, GTX 750)",
             "Mid Range (GTX 1050-1660, RTX 2060)", "High End (RTX 2070-3070, RTX 4060)",
             "Ultra (RTX 3080+, RTX 4070+)"]

# Device defaults, field by field.
DEVICE_DEFAULTS = {
    "device_type": "PC Desktop", "cpu_tier": "Mid Range (i5/Ryzen 5)",
    "gpu_tier": "Mid Range (GTX 1050-1660, RTX 2060)", "ram_gb": 8, "storage_gb": 256,
    "storage_type": "SSD", "has_dedicated_gpu": True, "vr_capable": False,
}

# Device score points.
CPU_POINTS = {CPU_TIERS[0]: 10, CPU_TIERS[1]: 18, CPU_TIERS[2]: 23, CPU_TIERS[3]: 25}
CPU_UNKNOWN_POINTS = 15
GPU_POINTS = {GPU_TIERS[0]: 5, GPU_TIERS[1]: 12, GPU_TIERS[2]: 22, GPU_TIERS[3]: 30, GPU_TIERS[4]: 35}
GPU_UNKNOWN_POINTS = 15
GPU_SHARED_POINTS = 5
RAM_POINTS = [(32, 20), (16, 16), (8, 12), (4, 6)]
RAM_MIN_POINTS = 3
TYPE_POINTS = {"PC Desktop": 10, "Gaming Laptop": 9, "Console (PS/Xbox)": 8, "VR Headset": 8,
               "Laptop": 7, "Steam Deck": 7, "Tablet": 4, "Phone": 3}
TYPE_UNKNOWN_POINTS = 5

# Graphics settings per score band: (lower bound, quality, resolution, frame rate, ray tracing).
SETTINGS_BANDS = [
    (85, "Ultra", "4K", "144+", "On"),
    (70, "High", "1440p", "60-144", "Medium"),
    (50, "Medium", "1080p", "60", "Off"),
    (30, "Low", "720p", "30-60", "Off"),
    (None, "Lowest", "720p or lower", "30", "Not supported"),
]

# GPU level of a tier label for compatibility checks; unknown labels are level 2.
GPU_LEVELS = {GPU_TIERS[0]: 0, GPU_TIERS[1]: 1, GPU_TIERS[2]: 2, GPU_TIERS[3]: 3, GPU_TIERS[4]: 4}
GPU_UNKNOWN_LEVEL = 2

# Hardware needs per genre, in match order: (genre, RAM GB, GPU level, storage GB).
GENRE_REQUIREMENTS = [
    ("Action", 8, 2, 50), ("Adventure", 8, 2, 40), ("RPG", 8, 2, 60), ("Strategy", 8, 1, 30),
    ("Simulation", 8, 2, 40), ("Racing", 8, 2, 50), ("Sports", 8, 2, 50), ("Puzzle", 4, 0, 5),
    ("Casual", 4, 0, 5), ("Indie", 4, 1, 10), ("VR", 16, 3, 30), ("MMO", 8, 2, 60),
    ("Horror", 8, 2, 40), ("Shooter", 8, 2, 50), ("Fighting", 8, 2, 40),
]
DEFAULT_REQUIREMENT = (8, 2, 30)

# Compatibility check points: RAM, GPU, storage, VR, device type; pass mark.
CHECK_POINTS = {"ram": 25, "gpu": 35, "storage": 20, "vr": 10, "device_type": 10}
STORAGE_HEADROOM = 1.5
COMPATIBLE_AT = 60
MOBILE_FRIENDLY = ["Casual", "Puzzle", "Card", "Board", "Indie"]
