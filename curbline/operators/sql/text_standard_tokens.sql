-- Expression: the tokens of t, each in its standard form.
[coalesce(MAP {
    'FIRST': '1ST', 'SECOND': '2ND', 'THIRD': '3RD', 'FOURTH': '4TH', 'FIFTH': '5TH',
    'SIXTH': '6TH', 'SEVENTH': '7TH', 'EIGHTH': '8TH', 'NINTH': '9TH', 'TENTH': '10TH',
    'ELEVENTH': '11TH', 'TWELFTH': '12TH', 'THIRTEENTH': '13TH', 'FOURTEENTH': '14TH',
    'FIFTEENTH': '15TH', 'SIXTEENTH': '16TH', 'SEVENTEENTH': '17TH', 'EIGHTEENTH': '18TH',
    'NINETEENTH': '19TH', 'TWENTIETH': '20TH', 'STREET': 'ST', 'AV': 'AVE', 'AVENUE': 'AVE',
    'ROAD': 'RD', 'DRIVE': 'DR', 'LANE': 'LN', 'CIRCLE': 'CIR', 'SQUARE': 'SQ', 'TERRACE': 'TER',
    'CRESCENT': 'CRES', 'PKY': 'PKWY', 'PARKWAY': 'PKWY', 'WALK': 'WLK', 'BL': 'BLVD',
    'BOULEVARD': 'BLVD', 'HY': 'HWY', 'HIGHWAY': 'HWY', 'PZ': 'PLZ', 'PLAZA': 'PLZ',
    'CORP': 'CORPORAL'
}[w], w) FOR w IN ${text_tokens}]
