"""Keyword rules for tagging job descriptions."""

from tablewright.operators.tagging import Phrase, RuleSet

# Technical skills to match. Output tags use this order and spelling.
SKILLS = [
    "Python",
    "SQL",
    "Spark",
    "Snowflake",
    "AWS",
    "Java",
    "JavaScript",
    "Scala",
    "Tableau",
    "ETL",
    "Talend",
    "Informatica",
    "BigQuery",
    "PowerBI",
    "Looker",
    "Redshift",
    "DBT",
    "Airflow",
    "HIVE",
    "Azure",
    "GCP",
    "Docker",
    "Kubernetes",
    "Kafka",
    "MongoDB",
    "PostgreSQL",
    "MySQL",
    "Oracle",
    "Cassandra",
    "Redis",
    "Terraform",
    "Jenkins",
    "Git",
    "Linux",
    "Hadoop",
    "Pandas",
    "NumPy",
    "TensorFlow",
    "PyTorch",
    "Scikit-learn",
    "R",
    "SAS",
    "SPSS",
    "Excel",
]

# Experience levels and their patterns. The first matching level takes precedence.
EXPERIENCE_LEVELS = {
    "Entry": [
        "entry",
        "junior",
        "fresher",
        Phrase(r"under\s+1\s+year", ["under"]),
        Phrase(r"0[-\s]?2\s+years?", ["0", "02"]),
        Phrase(r"0[-\s]?to[-\s]?2\s+years?", ["0", "0to", "0to2"]),
    ],
    "Mid": [
        "mid",
        "intermediate",
        Phrase(r"3[-\s]?5\s+years?", ["3", "35"]),
        Phrase(r"3[-\s]?to[-\s]?5\s+years?", ["3", "3to", "3to5"]),
    ],
    "Senior": [
        "senior",
        "lead",
        "manager",
        "principal",
        "staff",
        "architect",
        Phrase(r"6\+?\s+years?", ["6"]),
        Phrase(r"8\+?\s+years?", ["8"]),
    ],
}

# Employment and workplace types and their patterns.
JOB_TYPES = {
    "Full-time": [Phrase(r"full[-\s]?time", ["full", "fulltime"])],
    "Part-time": [Phrase(r"part[-\s]?time", ["part", "parttime"])],
    "Contract": ["contract"],
    "Internship": ["intern", "internship"],
    "Remote": ["remote"],
    "Hybrid": ["hybrid"],
}

# Benefit categories and their keywords.
BENEFITS = {
    "Insurance": ["insurance", "medical", "dental", "vision", "health"],
    "Bonus": ["bonus", "incentive", "commission"],
    "Retirement": ["retirement", "401k", "pension"],
    "Stock": ["stock", "equity", "shares", "rsu"],
    "Assistance": ["assistance", "support", "help"],
    "Development": ["development", "training", "education", "learning"],
    "Vacation": ["vacation", "pto", "paid time off", "leave"],
    "Flexible": ["flexible", "work from home", "wfh"],
}

# Rule set for each column derived from the job description.
DESCRIPTION_RULES = {
    "skills": RuleSet({skill: [skill] for skill in SKILLS}),
    "experience_level": RuleSet(EXPERIENCE_LEVELS, first_only=True),
    "job_type": RuleSet(JOB_TYPES),
    "benefits": RuleSet(BENEFITS),
}
