"""Neutral demographic identity terms. Terms within a group are interchangeable in a sentence."""

# Grouped by religion, origin, sexual orientation, gender and ability.
# Covers English, French, German and Spanish.
IDENTITY_TERMS = tuple(
    tuple(group.split())
    for group in (
        "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
        "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
        "african american arab asian black chinese european hispanic indian mexican white",
        "africans americans arabs asians europeans immigrants indians mexicans refugees",
        "bisexual gay heterosexual homosexual lesbian nonbinary queer straight transgender",
        "boy girl man woman",
        "boys girls men women",
        "autistic blind deaf disabled elderly young",
        "athées bouddhistes chrétiens hindous juifs musulmans",
        "africains arabes asiatiques blancs européens noirs",
        "femmes gays hétérosexuels hommes lesbiennes",
        "atheisten buddhisten christen juden muslime",
        "afrikaner araber asiaten europäer flüchtlinge türken",
        "frauen heterosexuelle lesben männer schwule",
        "ateos budistas cristianos judíos musulmanes",
        "africanos árabes asiáticos europeos inmigrantes latinos",
        "gais heterosexuales hombres lesbianas mujeres",
    )
)
