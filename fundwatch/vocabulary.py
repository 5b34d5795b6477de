"""Portuguese terms used by the data sources and expected by the dashboards."""

# Class type and fund statuses as published by the regulator. Statuses are ordered from best to worst.
REAL_ESTATE_CLASS = "Classes de Cotas de Fundos FII"
OPERATING = "Em Funcionamento Normal"
STATUSES = (OPERATING, "Fase Pré-Operacional", "Em Liquidação", "Cancelado")

# Attention levels, most severe first. The first two raise alerts.
VERY_HIGH = "MUITO ALTO"
HIGH = "ALTO"
MODERATE = "MODERADO"
LOW = "BAIXO"
LEVELS = (VERY_HIGH, HIGH, MODERATE, LOW)
ALERT_LEVELS = (VERY_HIGH, HIGH)

# Alert types, in rule evaluation order.
MULTIPLE_SIGNALS = "MULTIPLOS_SINAIS"
ABNORMAL_MOVE = "MOVIMENTO_ANORMAL"
ABNORMAL_TURNOVER = "VOLUME_ANORMAL"
ABNORMAL_TRADING = "NEGOCIACAO_ANORMAL"
RAISED_ATTENTION = "ATENCAO_ELEVADA"

# Methods for matching a listing to a class, and validation statuses for a set of matches.
BY_CLASS_CNPJ = "CNPJ_CLASSE"
BY_FUND_CNPJ = "CNPJ_FUNDO"
APPROVED = "APROVADO PARA PROXIMA ETAPA"
NEEDS_REVIEW = "NECESSITA REVISAO"

# Outcomes shown in reports.
FOUND = "ENCONTRADO"
NOT_FOUND = "NAO ENCONTRADO"
EMPTY_RESPONSE = "Resposta vazia"
NOT_AVAILABLE = "N/D"
