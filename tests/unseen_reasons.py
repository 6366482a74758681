"""Holdout set of synthetic labelled reasons, written after the theme seed words were frozen.

It measures how well the seed words generalize to unseen text, so do not tune them against it.
"""

UNSEEN_REASONS = {
    "illness": [
        "Down with a stomach bug since Sunday",
        "Terrible toothache, need to see someone",
        "Physiotherapy for my knee",
        "Tested positive, staying in bed",
        "Magenschmerzen seit gestern",
        "Termin beim Hautarzt",
        "Hemma med halsfluss",
        "Rendez-vous chez le médecin",
        "Tengo mucha fiebre",
        "Заболела, лежу дома",
    ],
    "work": [
        "Covering the late shift for a colleague",
        "Audit week at the firm",
        "My manager needs me on site",
        "Quarter-end deadline",
        "Kurzfristige Nachtschicht",
        "Messe in Hannover",
        "Måste jobba i helgen",
        "Réunion tardive au bureau",
        "Me toca doble turno",
        "Zostaję dłużej w pracy",
    ],
    "school": [
        "Meeting the new teacher",
        "Revision before the maths exam",
        "Graduation ceremony",
        "Elternsprechtag",
        "Einschulung",
        "Förskolan är stängd",
        "Sortie scolaire",
    ],
    "family": [
        "Great-aunt turns ninety",
        "My sister is getting married",
        "Visiting the grandparents",
        "Silberhochzeit meiner Eltern",
        "Middag hos farmor",
        "Baptême de mon neveu",
        "Comida con los abuelos",
    ],
    "activities": [
        "Away game with the handball team",
        "Violin recital on Saturday",
        "Swimming gala",
        "Reitturnier",
        "Innebandycup",
        "Cours de piano",
        "Partido de baloncesto",
    ],
    "travel": [
        "Long weekend in Lisbon",
        "Going skiing with friends",
        "Hiking trip in the Alps",
        "Sommerurlaub an der Ostsee",
        "Solresa till Kreta",
        "On part en vacances",
        "Viaje a la costa",
    ],
    "logistics": [
        "The car will not start",
        "Boiler burst, flat is uninhabitable",
        "Connecting flight cancelled",
        "Bahnstreik",
        "Tåget är försenat",
        "Grève des transports",
    ],
    "exchange": [
        "Switching weekends as agreed",
        "Paying back last Tuesday",
        "Wochenendtausch",
    ],
    "care_services": [
        "Supervised contact session",
        "Appointment with the social worker",
    ],
    "other": [
        "Because I said so",
        "Long story",
        "Will explain on the phone",
        "Einfach so",
    ],
}
