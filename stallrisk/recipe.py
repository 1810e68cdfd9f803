"""Constants of the registry's cleaning, labelling, training and scoring rules.

These values decide results: changing any of them changes the labels, the fitted
model or the presented scores.
"""

from __future__ import annotations

# Registry column names, in table order, as loaded into street_survey.
ANSWER_COLUMNS = [
    "filing_month", "gender", "age", "senior", "nationality", "product", "product_detail",
    "disability", "conflict_victim", "indigenous", "lgbtiq", "association",
]
SURVEY_COLUMNS = ["record_id", "municipality_code", "batch_id", "loaded_at", *ANSWER_COLUMNS]

# Missing text becomes this category after normalisation.
NULL_TOKEN = "NAN"

# Gender spellings accepted, mapped to the two canonical values; other rows are dropped.
GENDER_SYNONYMS = {
    "F": "FEMENINO", "FEMENIN": "FEMENINO", "MUJER": "FEMENINO", "FEMENINO": "FEMENINO",
    "M": "MASCULINO", "MASCULIN": "MASCULINO", "HOMBRE": "MASCULINO", "MASCULINO": "MASCULINO",
}

# Product synonyms, then lumping: the 5 most frequent values stay, the rest become OTROS.
PRODUCT_SYNONYMS = {"PRENDAS DE VESTIR": "ROPA", "PRENDAS_DE_VESTIR": "ROPA"}
PRODUCT_TOP_K = 5
PRODUCT_OTHER = "OTROS"

# Nationality synonyms, then lumping: values on fewer than 3 kept rows become OTRA.
NATIONALITY_SYNONYMS = {"COLOMBIANO": "COLOMBIANA", "VENEZOLANO": "VENEZOLANA"}
NATIONALITY_MIN_COUNT = 3
NATIONALITY_OTHER = "OTRA"

# Yes/no answers: these normalised tokens are true, everything else (and missing) false.
TRUE_TOKENS = ["SI", "SÍ", "VERDADERO", "TRUE", "1"]

# Flag columns of the survey, and which of them add to the vulnerability score.
FLAG_COLUMNS = ["disability", "conflict_victim", "indigenous", "lgbtiq", "association"]
SCORED_FLAGS = ["senior", "disability", "conflict_victim", "indigenous"]

# senior is recomputed as age strictly above this value; migrant is this nationality.
SENIOR_AGE = 60
MIGRANT_NATIONALITY = "VENEZOLANA"

# Risk levels: above the median score is high.
HIGH, LOW = "Alto", "Bajo"

# Model input, in training order.
FEATURES = [
    "gender", "age", "senior", "nationality", "product", "disability", "conflict_victim",
    "indigenous", "lgbtiq", "association", "migrant",
]
ENCODED_FEATURES = ["gender", "nationality", "product"]
DICTIONARY_FEATURES = ["gender", "nationality", "product", "risk_level"]
BINARY_FEATURES = ["senior", "disability", "conflict_victim", "indigenous", "lgbtiq",
                   "association", "migrant"]

# Split, oversampling and tuning.
TEST_SIZE = 0.2
SEED = 42
MAX_NEIGHBOURS = 5
FOLDS = 5
GRID_C = [0.1, 1.0, 10.0, 100.0]
GRID_PENALTIES = ["l1", "l2"]

# Scoring and presentation.
DISPLAY_LABELS = {"Alto": "Vulnerable", "Bajo": "No Vulnerable"}
UNDEFINED_CLASS = "Clase Indefinida"
AGE_HINT = "Número entre 18 y 90"
FORM_REQUIRED = ["gender", "age", "nationality", "product"]
FORM_CHECKBOXES = ["senior", "disability", "conflict_victim", "indigenous", "lgbtiq",
                   "association", "migrant"]
PAGE_SIZES = [10, 20, 30, 50, 100]

# Spanish month names in calendar order (filing months carry no year).
MONTHS = ["ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
          "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE"]

# Uploaded CSV header names (upper-cased, stripped) and the registry column each fills.
HEADER_COLUMNS = {
    "Nº": "record_no",
    "MES DE RADICACIÓN": "filing_month",
    "GENERO": "gender",
    "EDAD": "age",
    "ADULTO MAYOR": "senior",
    "NACIONALIDAD": "nationality",
    "PRODUCTO QUE VENDE": "product",
    "DETALLE DEL PRODUCTO": "product_detail",
    "PERSONA EN DISCAPACIDAD": "disability",
    "CERTIFICADO REGISTRO ÚNICO DE VÍCTIMAS CONFLICTO ARMADO": "conflict_victim",
    "CERTIFICADO RESGUARDO INDÍGENA": "indigenous",
    "IDENTIFICADO LGBTIQ+": "lgbtiq",
    "PERTENECE A ALGUNA ASOCIACIÓN": "association",
}
UPLOAD_COLUMNS = ["record_no", *ANSWER_COLUMNS]
# Columns a file must carry to be usable as training input.
TRAINING_COLUMNS = ["gender", "age", "senior", "nationality", "product", "disability",
                    "conflict_victim", "indigenous", "lgbtiq", "association"]
# Field texts that mean a missing value when column types are found, beside the empty text.
MISSING_TEXTS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", "-NaN", "-nan",
                 "NaN", "nan", "<NA>", "N/A", "n/a", "NA", "NULL", "null", "None"]
# Field separators tried on an uploaded header, in order of preference.
SEPARATORS = [",", ";", "\t"]
